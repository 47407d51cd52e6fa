WITH tasks AS (
    SELECT coalesce(work_dir, 'unknown') AS work_dir, v.duration_seconds AS seconds,
           CASE WHEN task_id IN (SELECT task_id FROM logged_calls
                                 WHERE call_kind = 'download' AND http_status BETWEEN 200 AND 299) THEN 'delivered'
                WHEN final_status IS NULL THEN 'unfinished'
                WHEN final_status = 'SUCCEEDED' THEN 'uncollected' ELSE 'failed' END AS ending
    FROM task_lives t
    LEFT JOIN queued_requests r ON r.request_id = t.request_id
    LEFT JOIN video_readings v ON v.request_id = t.request_id
)
SELECT work_dir, count(*) AS task_count, count(*) - count(seconds) AS unmeasured_count,
       coalesce(sum(seconds), 0) AS sent_seconds,
       coalesce(sum(seconds) FILTER (ending = 'delivered'), 0) AS delivered_seconds,
       coalesce(sum(seconds) FILTER (ending = 'unfinished'), 0) AS unfinished_seconds,
       coalesce(sum(seconds) FILTER (ending = 'uncollected'), 0) AS uncollected_seconds,
       coalesce(sum(seconds) FILTER (ending = 'failed'), 0) AS failed_seconds,
       (unfinished_seconds + uncollected_seconds + failed_seconds) / nullif(sent_seconds, 0) AS undelivered_share
FROM tasks
GROUP BY work_dir
