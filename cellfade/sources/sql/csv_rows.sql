-- Each data line of the accepted files as typed required values.
-- uses: csv_cells
SELECT source_file,
       max(as_double) FILTER (name = 'battery_state_of_charge_pct') AS battery_state_of_charge_pct,
       max(as_double) FILTER (name = 'ambient_air_temperature_degc') AS ambient_air_temperature_degc,
       max(as_bigint) FILTER (name = 'unitID') AS unitid,
       max(as_bigint) FILTER (name = 'RptTimestamp') AS rpttimestamp,
       max(as_double) FILTER (name = 'm_vs') AS m_vs,
       max(as_bigint) FILTER (name = 'battery_available_energy_wh') AS battery_available_energy_wh,
       bool_or(is_undeclared AND cell IS NULL) AS undeclared_empty
FROM csv_cells
GROUP BY source_file, line_no
