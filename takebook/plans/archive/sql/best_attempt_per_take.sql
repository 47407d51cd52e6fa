WITH attempts AS (
    SELECT source_video, run_id, coalesce(checks_passed, 0) AS checks_passed, warning_count, created_at,
           task IS NOT NULL AND list_contains(names, 'output.mp4') AS is_candidate
    FROM archived_runs LEFT JOIN review_verdicts USING (run_id)
    WHERE source_video IS NOT NULL
)
SELECT source_video, run_id, checks_passed, warning_count, count(*) OVER (PARTITION BY source_video) AS attempt_count,
       count(*) FILTER (is_candidate) OVER (PARTITION BY source_video) AS candidate_count
FROM attempts
QUALIFY is_candidate AND row_number() OVER (
    PARTITION BY source_video
    ORDER BY is_candidate DESC, checks_passed DESC, warning_count, created_at DESC NULLS LAST, run_id DESC) = 1
