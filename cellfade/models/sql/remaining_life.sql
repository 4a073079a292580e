-- uses: daily
SELECT unitid, count(*) AS n_days, regr_slope(capacity, age) AS slope_per_day,
       regr_intercept(capacity, age) AS start_capacity,
       if(slope_per_day < 0 AND start_capacity > 0, -0.2 * start_capacity / slope_per_day - max(age), NULL) AS days_left
FROM (SELECT *, epoch_day - min(epoch_day) OVER (PARTITION BY unitid) AS age FROM daily)
GROUP BY unitid
HAVING n_days >= 5
