-- uses: rated
SELECT decile, min(m_vs) AS min_m_vs, max(m_vs) AS max_m_vs, count(*) AS n_rates, avg(velocity) AS avg_velocity
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY m_vs) - 1) // count(*) OVER ())::INTEGER AS decile FROM rated)
GROUP BY ALL
