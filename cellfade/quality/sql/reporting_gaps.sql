-- uses: paired
SELECT unitid, prev_rpttimestamp AS gap_start, rpttimestamp AS gap_end, prev_capacity - capacity AS capacity_lost,
       (SELECT count(*) FROM named_readings AS other
        WHERE NOT other.is_clean AND other.unitid = paired.unitid
          AND other.rpttimestamp > paired.prev_rpttimestamp AND other.rpttimestamp < paired.rpttimestamp) AS n_dropped
FROM paired
WHERE rpttimestamp - prev_rpttimestamp > 86400
