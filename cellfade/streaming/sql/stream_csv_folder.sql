-- uses: folder_files as files, csv_readings
SELECT * EXCLUDE (charge, temperature, energy) FROM csv_readings
