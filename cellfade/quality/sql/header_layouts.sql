-- uses: folder_files as files, csv_headers
SELECT array_to_string(names, '|') AS header, count(*) AS n_files, sum(n_lines)::BIGINT AS n_rows,
       count(*) FILTER (len(missing) = 0) AS n_usable, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM files
JOIN csv_headers USING (source_file)
JOIN (
    SELECT source_file, count(*) FILTER (line_no > 1 AND regexp_matches(line, '[^\x00-\x20]')) AS n_lines FROM csv_lines GROUP BY ALL
) USING (source_file)
WHERE content <> ''
GROUP BY ALL
