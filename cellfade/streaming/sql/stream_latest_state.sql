-- uses: cleaned
SELECT unitid, rpttimestamp, charge, temperature, capacity, min(rpttimestamp) OVER unit AS first_time,
       count(*) OVER unit AS n_readings
FROM cleaned
WINDOW unit AS (PARTITION BY unitid)
QUALIFY row_number() OVER (unit ORDER BY (rpttimestamp, energy, charge, temperature, m_vs) DESC) = 1
