SELECT task_id, request_id, created_at, coalesce(o.timeout_minutes, 15) AS timeout_minutes, finished_at, final_status,
       elapsed_micros / 1e6 AS elapsed_seconds,
       (elapsed_micros <= coalesce(o.timeout_minutes, 15) * 6e7) IS NOT TRUE AS timed_out
FROM task_lives LEFT JOIN request_options o USING (request_id)
