-- Each unit's median capacity per day.
-- uses: cleaned
SELECT unitid, epoch_day, count(*) AS n_readings, median(capacity) AS capacity FROM cleaned GROUP BY ALL
