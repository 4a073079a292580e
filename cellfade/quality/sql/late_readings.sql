-- uses: cleaned
SELECT loaded_at::DATE AS load_date, count(*) AS n_readings, count(*) FILTER (behind > 0) AS n_late,
       count(DISTINCT unitid) FILTER (behind > 0) AS n_late_units, max(behind) FILTER (behind > 0) AS max_seconds_behind
FROM (
    SELECT *, max(rpttimestamp) OVER earlier_loads - rpttimestamp AS behind
    FROM cleaned
    WINDOW earlier_loads AS (PARTITION BY unitid ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
GROUP BY ALL
