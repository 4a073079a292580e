-- uses: cleaned
WITH RECURSIVE links AS (
    SELECT DISTINCT one.source_file, other.source_file AS linked
    FROM cleaned AS one JOIN cleaned AS other USING (unitid, rpttimestamp)
    WHERE one.source_file <> other.source_file
), reachable(source_file, reached) AS (
    SELECT DISTINCT source_file, source_file FROM readings
    UNION
    SELECT reachable.source_file, linked FROM reachable JOIN links ON reached = links.source_file
)
SELECT source_file, min(reached) AS group_file, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.source_file = reachable.source_file) AS n_linked
FROM reachable
GROUP BY source_file
