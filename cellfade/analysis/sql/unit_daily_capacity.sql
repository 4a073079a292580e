-- uses: daily
SELECT *, avg(capacity) OVER (in_order RANGE 29 PRECEDING) AS capacity_30d,
       (lag(capacity) OVER in_order - capacity) / (epoch_day - lag(epoch_day) OVER in_order) AS loss_per_day
FROM daily
WINDOW in_order AS (PARTITION BY unitid ORDER BY epoch_day)
