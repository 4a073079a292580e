-- uses: folder_files as files, csv_rows
SELECT * FROM csv_rows
