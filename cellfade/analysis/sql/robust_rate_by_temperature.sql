-- uses: rated
SELECT band, count(*) AS n_rates, quantile_cont(velocity, 0.25) AS p25, quantile_cont(velocity, 0.5) AS p50,
       quantile_cont(velocity, 0.75) AS p75,
       avg(velocity) FILTER (place > n // 20 AND place <= n - n // 20) AS trimmed_mean
FROM (
    SELECT *, row_number() OVER (PARTITION BY band ORDER BY velocity) AS place, count(*) OVER (PARTITION BY band) AS n
    FROM rated
)
GROUP BY band
