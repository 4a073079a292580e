-- uses: paired
SELECT unitid, rpttimestamp, prev_rpttimestamp FROM paired
