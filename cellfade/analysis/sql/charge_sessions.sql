-- uses: kept
WITH marked AS (
    SELECT *, rpttimestamp - lag(rpttimestamp) OVER series <= 1800
              AND energy > lag(energy) OVER series AND charge >= lag(charge) OVER series AS charging
    FROM kept
    WINDOW series AS (PARTITION BY unitid ORDER BY rpttimestamp)
), numbered AS (
    SELECT *, count(*) FILTER (charging IS NOT TRUE) OVER (PARTITION BY unitid ORDER BY rpttimestamp) AS run FROM marked
)
SELECT unitid, min(rpttimestamp) AS start_time, max(rpttimestamp) AS end_time, count(*) - 1 AS n_steps,
       max(energy) - min(energy) AS energy_gained, max(charge) - min(charge) AS charge_gained,
       energy_gained / nullif(charge_gained, 0) AS capacity
FROM numbered
GROUP BY unitid, run
HAVING n_steps >= 3
