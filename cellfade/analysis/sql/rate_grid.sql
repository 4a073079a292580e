-- uses: rated
SELECT band AS temperature_band, 10 * floor(m_vs / 10) AS m_vs_band, count(*) AS n_rates,
       count(DISTINCT unitid) AS n_units, avg(velocity) AS avg_velocity
FROM rated
GROUP BY CUBE (temperature_band, m_vs_band)
HAVING n_rates > 0
