-- uses: named_readings
SELECT source_file, unitid, rpttimestamp, capacity FROM named_readings
