-- uses: rated, cleaned_after_delivery as analysed, analysed_report
SELECT dimension, key, coalesce(n_before, 0) AS n_before, avg_before, coalesce(n_rates, 0) AS n_after,
       avg_velocity AS avg_after
FROM (
    SELECT dimension, key, count(*) AS n_before, avg(velocity) AS avg_before
    FROM rated UNPIVOT (key FOR dimension IN (m_vs, temperature))
    GROUP BY ALL
) FULL JOIN analysed_report USING (dimension, key)
