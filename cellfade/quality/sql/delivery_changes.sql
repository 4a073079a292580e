WITH new_rows AS (
    SELECT source_file, battery_state_of_charge_pct, ambient_air_temperature_degc, unitid, rpttimestamp, m_vs,
           battery_available_energy_wh
    FROM new_readings
), old_rows AS (
    SELECT source_file, battery_state_of_charge_pct, ambient_air_temperature_degc, unitid, rpttimestamp, m_vs,
           battery_available_energy_wh
    FROM readings
), counts AS (
    SELECT source_file, count(*) FILTER (part = 'old') AS n_old, count(*) FILTER (part = 'new') AS n_new,
           count(*) FILTER (part = 'added') AS n_added, count(*) FILTER (part = 'removed') AS n_removed
    FROM (
        SELECT source_file, 'old' AS part FROM old_rows
        UNION ALL SELECT source_file, 'new' FROM new_rows
        UNION ALL SELECT source_file, 'added' FROM (FROM new_rows EXCEPT ALL FROM old_rows)
        UNION ALL SELECT source_file, 'removed' FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    )
    GROUP BY ALL
)
SELECT source_file,
       CASE WHEN n_old = 0 THEN 'new' WHEN n_added + n_removed = 0 THEN 'unchanged' ELSE 'changed' END AS status,
       n_old, n_new, n_added, n_removed
FROM counts
WHERE n_new > 0
