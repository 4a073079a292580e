-- uses: rated
SELECT unitid, rpttimestamp, velocity, unit_median,
       median(abs(velocity - unit_median)) OVER (PARTITION BY unitid) AS unit_mad,
       (velocity - unit_median) / nullif(unit_mad, 0) AS score
FROM (SELECT *, median(velocity) OVER (PARTITION BY unitid) AS unit_median FROM rated)
QUALIFY count(*) OVER (PARTITION BY unitid) >= 10 AND abs(score) > 10
