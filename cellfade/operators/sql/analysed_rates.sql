-- The rates among the rows of a preceding table named analysed, which have passed its zero filter.
SELECT *, (lag(energy / charge) OVER series - energy / charge)
              / nullif(rpttimestamp - lag(rpttimestamp) OVER series, 0) AS velocity
FROM analysed
WINDOW series AS (PARTITION BY unitid ORDER BY rpttimestamp, energy, charge, temperature, m_vs)
QUALIFY velocity <> 0
