WITH excerpts AS (
    SELECT run_id, source_video, trim_start_seconds AS since, trim_start_seconds + trim_duration_seconds AS till
    FROM archived_runs
    WHERE source_video IS NOT NULL AND trim_start_seconds >= 0 AND trim_duration_seconds > 0
), openings AS (
    SELECT DISTINCT source_video, since FROM excerpts e
    WHERE NOT EXISTS (SELECT 1 FROM excerpts o
                      WHERE o.source_video = e.source_video AND o.since < e.since AND e.since <= o.till)
), placed AS (
    SELECT *, (SELECT count(*) FROM openings o WHERE o.source_video = e.source_video AND o.since <= e.since) AS place
    FROM excerpts e
)
SELECT source_video, place::INTEGER AS stretch_no, min(since) AS from_seconds, max(till) AS to_seconds,
       count(*) AS run_count
FROM placed
GROUP BY source_video, place
