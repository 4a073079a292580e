-- uses: rated
SELECT ambient_air_temperature_degc, avg(velocity) AS avg_velocity, count(*) AS n_rates,
       row_number() OVER (ORDER BY ambient_air_temperature_degc) AS position
FROM rated
GROUP BY ambient_air_temperature_degc
