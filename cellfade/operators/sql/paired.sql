-- Each clean reading with its predecessor.
-- uses: cleaned
SELECT *,
       lag(rpttimestamp) OVER series AS prev_rpttimestamp,
       lag(capacity) OVER series AS prev_capacity,
       (prev_capacity - capacity) / nullif(rpttimestamp - prev_rpttimestamp, 0) AS velocity
FROM cleaned
WINDOW series AS (PARTITION BY unitid ORDER BY rpttimestamp, energy, charge, temperature, m_vs, source_file)
