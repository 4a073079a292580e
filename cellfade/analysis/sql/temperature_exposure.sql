-- uses: kept
SELECT unitid, band, sum(elapsed)::BIGINT AS seconds, sum(elapsed) / sum(sum(elapsed)) OVER (PARTITION BY unitid) AS share,
       sum(elapsed * charge) / sum(elapsed) AS avg_charge
FROM (SELECT *, rpttimestamp - lag(rpttimestamp) OVER (PARTITION BY unitid ORDER BY rpttimestamp) AS elapsed FROM kept)
WHERE elapsed <= 1800
GROUP BY unitid, band
