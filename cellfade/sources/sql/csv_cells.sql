-- Each cell of each data line of the accepted files, under its header name, with the numbers it can stand for.
-- uses: csv_headers
SELECT source_file, line_no, line, place, name,
       list_position(required, name) AS required_place,
       name IN ('unitID', 'RptTimestamp', 'battery_available_energy_wh') AS is_integer_column,
       required_place IS NULL AND name NOT IN (
           '_c0', 'Unnamed: 0', 'Unnamed: 0.1', 'Latitude', 'Longitude', 'Altitude', 'odometer_distance_m',
           'hvbatt_max_cell_temp_c', 'hvbatt_min_cell_temp_c', 'fleet', 'mil_V', 'battery_regen_lifetime_wh',
           'hvac_cycle_wh', 'vehicle_speed_kph'
       ) AS is_undeclared,
       nullif(cells[place], '') AS cell,
       regexp_full_match(trim(cell, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_decimal,
       if(is_decimal AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS as_double,
       CASE WHEN regexp_full_match(trim(cell, ' '), '[+-]?[0-9]+\.?[0-9]*')
            THEN try_cast(split_part(cell, '.', 1) AS BIGINT)
            ELSE try_cast(trunc(as_double) AS BIGINT) END AS as_bigint
FROM (
    SELECT source_file, line_no, line, cells, required, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM csv_lines JOIN csv_headers USING (source_file)
    WHERE len(missing) = 0 AND line_no > 1 AND regexp_matches(line, '[^\x00-\x20]')
)
