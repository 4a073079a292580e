-- uses: rated
SELECT band, count(*) AS n_rates, count(DISTINCT unitid) AS n_units, avg(velocity) AS avg_velocity,
       stddev_samp(velocity) AS stddev_velocity, stddev_velocity / sqrt(n_rates) AS std_error,
       avg((velocity > 0)::INTEGER) AS share_losing
FROM rated
GROUP BY band
