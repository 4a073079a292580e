-- uses: folder_files as files, csv_readings as analysed, analysed_report
SELECT dimension, key, avg_velocity FROM analysed_report
