-- uses: folder_files as files, csv_cells
SELECT source_file AS path, (place - 1)::INTEGER AS position, name AS column_name, count(cell) AS n_values,
       CASE WHEN n_values = 0 THEN 'string'
            WHEN n_values = count(as_bigint) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'bigint'
            WHEN bool_and(is_decimal OR trim(cell, ' ') = 'NaN') THEN 'double'
            ELSE 'string' END AS inferred_type,
       CASE WHEN name IN ('unitID', 'RptTimestamp', 'battery_available_energy_wh') THEN inferred_type = 'bigint'
            WHEN list_contains(required, name) THEN inferred_type = 'double' END AS as_declared
FROM (
    SELECT source_file, required, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM csv_headers
    WHERE len(missing) = 0
) LEFT JOIN csv_cells USING (source_file, place, name)
GROUP BY source_file, place, name, required
