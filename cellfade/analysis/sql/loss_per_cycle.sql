-- uses: kept
SELECT unitid, coalesce(sum(fall) FILTER (fall > 0 AND elapsed <= 1800), 0) / 100 AS cycles,
       list_median(list(capacity ORDER BY rpttimestamp)[:25])
           - list_median(list(capacity ORDER BY rpttimestamp DESC)[:25]) AS capacity_lost,
       capacity_lost / nullif(cycles, 0) AS loss_per_cycle
FROM (
    SELECT *, lag(charge) OVER series - charge AS fall, rpttimestamp - lag(rpttimestamp) OVER series AS elapsed
    FROM kept
    WINDOW series AS (PARTITION BY unitid ORDER BY rpttimestamp)
)
GROUP BY unitid
