-- uses: daily
SELECT unitid, count(*) AS n_days, min(epoch_day) AS first_day, max(epoch_day) AS last_day,
       list_avg(list(capacity ORDER BY epoch_day)[:3]) AS initial_capacity,
       list_avg(list(capacity ORDER BY epoch_day DESC)[:3]) AS current_capacity,
       current_capacity / nullif(initial_capacity, 0) AS health
FROM daily
GROUP BY unitid
