WITH gaps AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY work_dir ORDER BY requested_at) + INTERVAL 30 MINUTE
        AS after_pause
    FROM queued_requests
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY work_dir ORDER BY requested_at) AS session_no FROM gaps
)
SELECT work_dir, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS request_count,
       count(*) FILTER (preflight_only) AS dry_run_count,
       count(coalesce(trim_start, trim_duration)) AS manual_trim_count
FROM numbered
GROUP BY work_dir, session_no
