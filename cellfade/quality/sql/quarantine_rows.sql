-- uses: folder_files as files, csv_cells
SELECT source_file, line_no, name AS column_name,
       CASE WHEN required_place IS NULL THEN if(is_undeclared AND cell IS NULL, 'undeclared_empty', NULL)
            WHEN cell IS NULL THEN 'empty'
            WHEN if(is_integer_column, as_bigint, as_double) IS NULL THEN 'malformed'
            WHEN if(is_integer_column, as_bigint, as_double) = 0 THEN 'zero' END AS reason,
       line
FROM csv_cells
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY required_place NULLS LAST, place) = 1
