-- uses: with_odometer
WITH least_readings AS (
    SELECT * FROM with_odometer
    QUALIFY row_number() OVER (PARTITION BY unitid, rpttimestamp ORDER BY energy, charge, temperature, m_vs, metres) = 1
), marked AS (
    SELECT *, rpttimestamp - lag(rpttimestamp) OVER series <= 1800 AND metres > lag(metres) OVER series AS moving
    FROM least_readings
    WINDOW series AS (PARTITION BY unitid ORDER BY rpttimestamp)
), numbered AS (
    SELECT *, count(*) FILTER (moving IS NOT TRUE) OVER (PARTITION BY unitid ORDER BY rpttimestamp) AS run FROM marked
)
SELECT unitid, min(rpttimestamp) AS start_time, max(rpttimestamp) AS end_time, max(metres) - min(metres) AS distance_m,
       arg_min(energy, rpttimestamp) - arg_max(energy, rpttimestamp) AS energy_used,
       1000 * energy_used / distance_m AS wh_per_km, avg(temperature) AS avg_temperature
FROM numbered
GROUP BY unitid, run
HAVING count(*) > 1
