-- What each week of the compacted table holds. How many files it takes is the writer's choice.
SELECT if(rpttimestamp > 0, rpttimestamp // 604800, -1) AS week, count(*) AS n_rows, count(DISTINCT unitid) AS n_units,
       count(DISTINCT source_file) AS n_source_files, min(rpttimestamp) AS min_time, max(rpttimestamp) AS max_time
FROM readings
GROUP BY ALL
