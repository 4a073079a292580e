WITH moments AS (
    SELECT unitid, rpttimestamp,
           min(ambient_air_temperature_degc) FILTER (NOT isnan(ambient_air_temperature_degc)) AS known
    FROM readings
    WHERE unitid <> 0 AND rpttimestamp <> 0
    GROUP BY ALL
), neighboured AS (
    SELECT *,
           max({'time': rpttimestamp, 'known': known}) FILTER (known IS NOT NULL)
               OVER (series RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) AS earlier,
           min({'time': rpttimestamp, 'known': known}) FILTER (known IS NOT NULL)
               OVER (series RANGE BETWEEN 1 FOLLOWING AND 3600 FOLLOWING) AS later
    FROM moments
    WINDOW series AS (PARTITION BY unitid ORDER BY rpttimestamp)
)
SELECT unitid, rpttimestamp,
       coalesce(earlier.known + (later.known - earlier.known) * (rpttimestamp - earlier.time) / (later.time - earlier.time),
                earlier.known, later.known) AS temperature,
       ['none', 'nearest', 'interpolated'][1 + list_count([earlier.known, later.known])] AS method
FROM neighboured
WHERE known IS NULL
