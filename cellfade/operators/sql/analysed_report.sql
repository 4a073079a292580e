-- Both results for the rows of analysed.
-- uses: analysed_rates
SELECT dimension, key + 0.0 AS key, count(*) AS n_rates, avg(velocity) AS avg_velocity
FROM analysed_rates UNPIVOT (key FOR dimension IN (m_vs, temperature))
GROUP BY ALL
