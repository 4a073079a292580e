-- uses: rated
WITH named AS (
    SELECT rated.week, velocity, max(lower(trim(coalesce(alike.fleet, ''), ' '))) AS fleet
    FROM rated JOIN cleaned AS alike USING (unitid, rpttimestamp, energy, charge, temperature, m_vs)
    GROUP BY unitid, rpttimestamp, rated.week, velocity
)
SELECT fleet, week, count(*) AS n_rates, avg(velocity) AS avg_velocity,
       sum(sum(velocity)) OVER to_date / sum(count(*)) OVER to_date AS avg_to_date
FROM named
GROUP BY fleet, week
WINDOW to_date AS (PARTITION BY fleet ORDER BY week)
