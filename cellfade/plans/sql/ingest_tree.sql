-- uses: uploaded_files as files, csv_rows
SELECT source_file, upload_id, path, n_versions, len(missing) = 0 AS accepted, coalesce(n_rows, 0) AS n_rows
FROM files
JOIN csv_headers USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n_rows FROM csv_rows GROUP BY ALL) USING (source_file)
