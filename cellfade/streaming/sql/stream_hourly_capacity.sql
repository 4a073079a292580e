-- uses: cleaned
SELECT unitid, 3600 * floor(rpttimestamp / 3600)::BIGINT AS hour_start, count(*) AS n_readings,
       avg(capacity) AS avg_capacity, min(capacity) AS min_capacity, max(capacity) AS max_capacity,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM cleaned
GROUP BY ALL
