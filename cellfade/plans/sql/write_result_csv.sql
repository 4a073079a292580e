-- uses: sort_by_key
SELECT dimension, key, avg_velocity, n_rates, row_number() OVER (PARTITION BY dimension ORDER BY key) AS position
FROM sort_by_key
