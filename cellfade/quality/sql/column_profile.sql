WITH cells AS (
    FROM (SELECT strftime(loaded_at, '%Y-%m') AS load_month, COLUMNS(* EXCLUDE (source_file, loaded_at))::VARCHAR FROM readings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_month))))
), numbers AS (
    SELECT *,
           if(regexp_full_match(trim(cell, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE) + 0.0, NULL) AS number,
           column_name IN ('battery_state_of_charge_pct', 'ambient_air_temperature_degc', 'm_vs') AS is_double
    FROM cells
)
SELECT load_month, column_name, count(*) - count(cell) AS n_null, count(number) AS n_numbers,
       count(cell) - count(number) AS n_other, count(*) FILTER (number = 0) AS n_zero,
       count(DISTINCT if(is_double AND cell IN ('-0.0', '-nan'), cell[2:], cell)) AS n_distinct,
       min(number) AS min_value, max(number) AS max_value
FROM numbers
GROUP BY ALL
