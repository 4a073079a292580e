-- The current version of each uploaded base name.
SELECT *, string_split(path, '/')[-1] AS source_file, count(*) OVER (PARTITION BY source_file) AS n_versions
FROM upload_files
WHERE path LIKE '%.csv'
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY uploaded_at DESC, upload_id DESC, path DESC) = 1
