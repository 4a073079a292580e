-- The CSV files directly in the data folder.
SELECT *, path AS source_file FROM data_files WHERE path LIKE '%.csv' AND path NOT LIKE '%/%'
