-- uses: daily, with_odometer
SELECT 10000 * floor(metres / 10000000) AS band_km, count(*) AS n_days, count(DISTINCT unitid) AS n_units,
       median(capacity / first_capacity) AS median_retention
FROM daily
JOIN (SELECT unitid, arg_min(capacity, epoch_day) AS first_capacity FROM daily GROUP BY ALL) USING (unitid)
JOIN (SELECT unitid, epoch_day, max(metres) AS metres FROM with_odometer GROUP BY ALL) USING (unitid, epoch_day)
WHERE first_capacity > 0
GROUP BY ALL
