-- The least clean reading of each unit and time.
-- uses: cleaned
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY unitid, rpttimestamp ORDER BY energy, charge, temperature, m_vs) = 1
