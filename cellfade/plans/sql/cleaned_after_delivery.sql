-- The clean readings once each delivered file has replaced the rows of its name.
SELECT *, battery_state_of_charge_pct AS charge, ambient_air_temperature_degc AS temperature,
       battery_available_energy_wh AS energy
FROM (FROM new_readings UNION ALL BY NAME FROM readings ANTI JOIN new_readings USING (source_file))
WHERE 0 NOT IN (charge, temperature, unitid, rpttimestamp, m_vs, energy)
  AND NOT (isnan(charge) OR isnan(temperature) OR isnan(m_vs))
