-- uses: rated
SELECT unitid, rpttimestamp, ambient_air_temperature_degc, m_vs, velocity FROM rated
