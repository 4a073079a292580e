-- uses: landed_files as files, csv_cells
SELECT source_file,
       max(cell) FILTER (name = 'battery_state_of_charge_pct') AS battery_state_of_charge_pct,
       max(cell) FILTER (name = 'ambient_air_temperature_degc') AS ambient_air_temperature_degc,
       max(cell) FILTER (name = 'unitID') AS unitid,
       max(cell) FILTER (name = 'RptTimestamp') AS rpttimestamp,
       max(cell) FILTER (name = 'm_vs') AS m_vs,
       max(cell) FILTER (name = 'battery_available_energy_wh') AS battery_available_energy_wh
FROM csv_cells
GROUP BY source_file, line_no
