-- uses: cleaned as analysed, analysed_report
SELECT * FROM analysed_report ORDER BY dimension, key
