-- uses: degradation_rate
SELECT unitid, rpttimestamp, prev_rpttimestamp IS NULL AS is_first, velocity FROM degradation_rate
