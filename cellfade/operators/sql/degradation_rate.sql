-- uses: paired
SELECT battery_state_of_charge_pct, ambient_air_temperature_degc, unitid, rpttimestamp, m_vs,
       battery_available_energy_wh, capacity, prev_rpttimestamp, prev_capacity,
       if(prev_rpttimestamp IS NULL, 0, velocity) AS velocity
FROM paired
