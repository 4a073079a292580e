-- uses: align_columns, enforce_schema
SELECT * FROM align_columns UNION ALL BY NAME SELECT * FROM enforce_schema
