SELECT source_file, loaded_at, battery_state_of_charge_pct, ambient_air_temperature_degc, unitid, rpttimestamp, m_vs,
       battery_available_energy_wh
FROM readings
