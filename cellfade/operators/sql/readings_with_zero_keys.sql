-- The complete readings, where only a zero temperature or m_vs is taken as real.
-- uses: named_readings
SELECT * FROM named_readings WHERE is_complete AND 0 NOT IN (charge, unitid, rpttimestamp, energy)
