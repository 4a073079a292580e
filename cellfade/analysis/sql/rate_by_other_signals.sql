-- uses: rated
WITH signals AS (
    SELECT unitid, rpttimestamp, energy, charge, temperature, m_vs, signal, max(try_cast(cell AS DOUBLE)) AS number,
           CASE signal WHEN 'vehicle_speed_kph' THEN 10 WHEN 'altitude' THEN 100 WHEN 'hvac_cycle_wh' THEN 1000
                       ELSE 5 END AS width
    FROM cleaned UNPIVOT (
        cell FOR signal IN (vehicle_speed_kph, hvbatt_max_cell_temp_c, hvbatt_min_cell_temp_c, altitude, hvac_cycle_wh)
    )
    WHERE regexp_full_match(trim(cell, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast(cell AS DOUBLE))
    GROUP BY ALL
)
SELECT signal, width * floor(number / width) + 0.0 AS band, count(*) AS n_rates, avg(velocity) AS avg_velocity
FROM rated JOIN signals USING (unitid, rpttimestamp, energy, charge, temperature, m_vs)
GROUP BY 1, 2
