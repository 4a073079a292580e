-- uses: daily
WITH fades AS (
    SELECT unitid, -regr_slope(capacity, epoch_day) / avg(capacity) AS fade
    FROM daily
    GROUP BY unitid
    HAVING count(*) >= 5 AND avg(capacity) > 0 AND fade > 0
), climates AS (
    SELECT unitid, median(temperature) + 273.15 AS kelvin FROM cleaned GROUP BY unitid HAVING kelvin > 0
)
SELECT count(*) AS n_units, nullif(regr_intercept(ln(fade), 1 / kelvin), 'NaN') AS intercept,
       nullif(regr_slope(ln(fade), 1 / kelvin), 'NaN') AS slope, exp(slope / 303.15 - slope / 293.15) AS factor_10c
FROM fades JOIN climates USING (unitid)
