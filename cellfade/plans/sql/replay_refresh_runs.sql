-- uses: cleaned
SELECT run_id, temperature, count(*) AS n_rates, avg(velocity) AS avg_velocity
FROM (
    SELECT run_id, temperature,
           (lag(capacity) OVER series - capacity) / nullif(rpttimestamp - lag(rpttimestamp) OVER series, 0) AS velocity
    FROM refresh_runs JOIN cleaned ON loaded_at <= triggered_at
    WINDOW series AS (PARTITION BY run_id, unitid ORDER BY rpttimestamp, energy, charge, temperature, m_vs)
)
WHERE velocity <> 0
GROUP BY ALL
