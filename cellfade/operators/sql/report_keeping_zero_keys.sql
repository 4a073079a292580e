-- uses: readings_with_zero_keys as analysed, analysed_report
SELECT * FROM analysed_report
