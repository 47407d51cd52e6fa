WITH RECURSIVE links AS (
    SELECT source_video AS a, source_image AS b FROM archived_runs WHERE a IS NOT NULL AND b IS NOT NULL
), arcs AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached (source_path, origin) AS (
    SELECT a, a FROM arcs GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN arcs ON a = source_path
), members AS (
    SELECT source_path, min(origin) AS family_id, (SELECT count(*) FROM links WHERE a = source_path) AS own_runs
    FROM reached
    GROUP BY source_path
)
SELECT source_path, family_id, count(*) OVER (PARTITION BY family_id) AS family_paths,
       (sum(own_runs) OVER (PARTITION BY family_id))::BIGINT AS family_runs
FROM members
