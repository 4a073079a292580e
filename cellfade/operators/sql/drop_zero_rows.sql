-- uses: align_columns
SELECT * FROM align_columns WHERE COLUMNS(*) <> 0
