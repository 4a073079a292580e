-- uses: cleaned
WITH marked AS (
    SELECT *, row_number() OVER series AS place, (energy, charge) IS DISTINCT FROM lag((energy, charge)) OVER series AS opens
    FROM cleaned
    WINDOW series AS (PARTITION BY unitid ORDER BY rpttimestamp, energy, charge, temperature, m_vs)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY unitid ORDER BY place) AS run FROM marked
)
SELECT unitid, min(rpttimestamp) AS start_time, max(rpttimestamp) AS end_time, count(*) AS n_readings, energy, charge,
       coalesce(bool_or(
           regexp_full_match(trim(vehicle_speed_kph, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND try_cast(vehicle_speed_kph AS DOUBLE) > 0
       ), false) AS moving
FROM numbered
GROUP BY unitid, run, energy, charge
HAVING count(DISTINCT rpttimestamp) >= 5
