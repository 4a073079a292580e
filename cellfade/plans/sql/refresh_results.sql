-- uses: cleaned_after_delivery as analysed, analysed_report
SELECT dimension, key, avg_velocity FROM analysed_report
