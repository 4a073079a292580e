-- uses: folder_files
SELECT path, strlen(content) AS n_bytes FROM folder_files
