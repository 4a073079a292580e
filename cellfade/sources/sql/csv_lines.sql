-- Every line of a preceding table named files, with its unquoted cells.
SELECT source_file, line_no, regexp_replace(raw_line, '\r$', '') AS line,
       list_transform(
           regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1),
           lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
       ) AS cells
FROM (
    SELECT source_file, unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT source_file, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines FROM files)
)
