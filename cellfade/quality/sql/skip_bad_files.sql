-- uses: folder_files as files, csv_headers
SELECT path,
       CASE WHEN path LIKE '%/%' OR path NOT LIKE '%.csv' THEN 'ignored'
            WHEN content IS NULL THEN 'unreadable'
            WHEN len(missing) > 0 THEN 'bad_header'
            ELSE 'accepted' END AS status,
       if(status = 'bad_header', array_to_string(missing, ','), NULL) AS missing,
       strlen(content) AS n_bytes
FROM data_files LEFT JOIN csv_headers ON path = source_file
