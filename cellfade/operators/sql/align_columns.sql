-- uses: drop_columns
SELECT * EXCLUDE (source_file, loaded_at) FROM drop_columns
