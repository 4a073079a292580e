-- uses: rated
WITH ranked AS (
    SELECT dimension, key, velocity,
           rank() OVER by_key + count(*) OVER by_key AS key_rank,
           rank() OVER by_rate + count(*) OVER by_rate AS rate_rank
    FROM rated UNPIVOT (key FOR dimension IN (m_vs, temperature))
    WINDOW by_key AS (PARTITION BY dimension ORDER BY key), by_rate AS (PARTITION BY dimension ORDER BY velocity)
)
SELECT dimension, count(key) AS n_rates, nullif(corr(key, velocity), 'NaN') AS pearson,
       nullif(corr(key_rank, rate_rank), 'NaN') AS spearman
FROM (VALUES ('m_vs'), ('temperature')) AS dimensions(dimension) LEFT JOIN ranked USING (dimension)
GROUP BY ALL
