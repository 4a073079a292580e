-- The landed history with short names for the required values, and whether a row has them all.
SELECT *,
       battery_state_of_charge_pct AS charge,
       ambient_air_temperature_degc AS temperature,
       battery_available_energy_wh AS energy,
       battery_available_energy_wh / nullif(battery_state_of_charge_pct, 0) AS capacity,
       coalesce(NOT isnan(charge) AND NOT isnan(temperature) AND NOT isnan(m_vs), false)
           AND unitid IS NOT NULL AND rpttimestamp IS NOT NULL AND energy IS NOT NULL AS is_complete,
       is_complete AND 0 NOT IN (charge, temperature, m_vs, unitid, rpttimestamp, energy) AS is_clean
FROM readings
