-- The CSV rows that the analysis uses.
-- uses: csv_rows
SELECT * EXCLUDE (undeclared_empty), battery_state_of_charge_pct AS charge, ambient_air_temperature_degc AS temperature,
       battery_available_energy_wh AS energy
FROM csv_rows
WHERE NOT undeclared_empty AND 0 NOT IN (charge, temperature, unitid, rpttimestamp, m_vs, energy)
