-- uses: daily
SELECT unitid, epoch_day, capacity, peak
FROM (
    SELECT *, max(capacity) OVER earlier_days AS peak, coalesce(capacity < 0.9 * peak, false) AS is_low
    FROM daily
    WINDOW earlier_days AS (PARTITION BY unitid ORDER BY epoch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
QUALIFY is_low AND NOT lag(is_low) OVER (PARTITION BY unitid ORDER BY epoch_day)
