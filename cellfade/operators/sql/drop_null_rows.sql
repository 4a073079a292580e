-- uses: align_columns
SELECT * FROM align_columns WHERE NOT isnan(COLUMNS(*)::DOUBLE)
