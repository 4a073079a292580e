-- The clean readings whose odometer holds a positive number.
-- uses: cleaned
SELECT *, try_cast(odometer_distance_m AS DOUBLE) AS metres
FROM cleaned
WHERE regexp_full_match(trim(odometer_distance_m, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND metres > 0 AND isfinite(metres)
