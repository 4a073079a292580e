-- uses: cleaned
SELECT unitid, rpttimestamp, count(*) AS n_readings, count(DISTINCT (energy, charge, temperature, m_vs)) AS n_variants,
       count(DISTINCT source_file) AS n_files, min(capacity) AS min_capacity, max(capacity) AS max_capacity
FROM cleaned
GROUP BY ALL
HAVING n_readings > 1
