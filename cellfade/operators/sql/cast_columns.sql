-- uses: scan_csv_mixed_headers
SELECT source_file AS path, * EXCLUDE (source_file, undeclared_empty) FROM scan_csv_mixed_headers
