-- uses: rated
SELECT unitid, rpttimestamp, temperature, m_vs, prev_rpttimestamp, velocity FROM rated
