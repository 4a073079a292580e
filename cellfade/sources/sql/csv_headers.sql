-- Each readable file's column names, and the required ones that it doesn't have exactly once.
-- uses: csv_lines
SELECT *, list_filter(required, lambda wanted: len(list_filter(names, lambda name: name = wanted)) <> 1) AS missing
FROM (
    SELECT source_file,
           list_transform(cells, lambda name, place: if(name = '', '_c' || (place - 1), name)) AS names,
           ['battery_state_of_charge_pct', 'ambient_air_temperature_degc', 'unitID', 'RptTimestamp', 'm_vs',
            'battery_available_energy_wh'] AS required
    FROM csv_lines
    WHERE line_no = 1
)
