-- uses: rated
SELECT m_vs, avg(velocity) AS avg_velocity, count(*) AS n_rates, row_number() OVER (ORDER BY m_vs) AS position
FROM rated
GROUP BY m_vs
