-- uses: paired
SELECT dimension, key, count(*) AS n_intervals, sum(rpttimestamp - prev_rpttimestamp)::BIGINT AS total_seconds,
       sum(prev_capacity - capacity) / total_seconds AS weighted_velocity
FROM paired UNPIVOT (key FOR dimension IN (m_vs, temperature))
WHERE rpttimestamp > prev_rpttimestamp
GROUP BY dimension, key
