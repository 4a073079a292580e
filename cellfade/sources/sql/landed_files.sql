-- The data folder after the uploads have replaced and added files.
-- uses: folder_files, uploaded_files
SELECT source_file, content FROM uploaded_files
UNION ALL
SELECT source_file, content FROM folder_files ANTI JOIN uploaded_files USING (source_file)
