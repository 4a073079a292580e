-- The usable readings, with their day, week and temperature band.
-- uses: named_readings
SELECT *,
       floor(rpttimestamp / 86400)::BIGINT AS epoch_day,
       floor(rpttimestamp / 604800)::BIGINT AS week,
       5 * floor(temperature / 5) AS band
FROM named_readings
WHERE is_clean
