-- uses: paired
SELECT unitid, rpttimestamp, capacity, prev_capacity FROM paired
