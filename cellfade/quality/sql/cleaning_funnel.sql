-- uses: paired
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (fate = 'missing') AS n_missing, count(*) FILTER (fate = 'zero') AS n_zero,
       count(*) FILTER (fate = 'first') AS n_first, count(*) FILTER (fate = 'tied') AS n_tied,
       count(*) FILTER (fate = 'unchanged') AS n_unchanged, count(*) FILTER (fate = 'rated') AS n_rated
FROM (
    SELECT source_file, if(is_complete, 'zero', 'missing') AS fate FROM named_readings WHERE NOT is_clean
    UNION ALL
    SELECT source_file, CASE WHEN prev_rpttimestamp IS NULL THEN 'first'
                             WHEN prev_rpttimestamp = rpttimestamp THEN 'tied'
                             WHEN prev_capacity = capacity THEN 'unchanged'
                             ELSE 'rated' END
    FROM paired
)
GROUP BY ALL
