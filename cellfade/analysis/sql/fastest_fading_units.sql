-- uses: daily
WITH fleets AS (
    SELECT unitid, first(lower(trim(fleet, ' ')) ORDER BY rpttimestamp DESC, lower(trim(fleet, ' ')) DESC) AS latest
    FROM cleaned
    WHERE trim(fleet, ' ') <> ''
    GROUP BY unitid
), fades AS (
    SELECT unitid, max(epoch_day) - min(epoch_day) AS span_days,
           (1 - arg_max(capacity, epoch_day) / arg_min(capacity, epoch_day)) / span_days AS fade_per_day
    FROM daily
    GROUP BY unitid
    HAVING span_days >= 30 AND arg_min(capacity, epoch_day) > 0
)
SELECT coalesce(latest, '') AS fleet,
       (row_number() OVER (PARTITION BY latest ORDER BY fade_per_day DESC, unitid))::INTEGER AS place,
       unitid, span_days, fade_per_day
FROM fades LEFT JOIN fleets USING (unitid)
QUALIFY place <= 10
