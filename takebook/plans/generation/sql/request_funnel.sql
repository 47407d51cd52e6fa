WITH stages AS (
    SELECT requested_at::DATE AS request_date, CASE
        WHEN preflight_only THEN 1
        WHEN (SELECT count(DISTINCT call_kind) FROM logged_calls c WHERE c.request_id = r.request_id
              AND call_kind IN ('upload_image', 'upload_video') AND error_json IS NULL) < 2 THEN 2
        WHEN request_id NOT IN (SELECT request_id FROM task_lives) THEN 3
        WHEN request_id NOT IN (SELECT request_id FROM task_lives WHERE final_status = 'SUCCEEDED') THEN 4
        WHEN request_id NOT IN (SELECT request_id FROM logged_calls
                                WHERE call_kind = 'download' AND http_status BETWEEN 200 AND 299) THEN 5
        ELSE 6 END AS reached
    FROM queued_requests r
)
SELECT request_date, count(*) AS requested, count(*) FILTER (reached >= 2) AS meant_to_run,
       count(*) FILTER (reached >= 3) AS uploaded, count(*) FILTER (reached >= 4) AS created,
       count(*) FILTER (reached >= 5) AS task_succeeded, count(*) FILTER (reached >= 6) AS downloaded
FROM stages
GROUP BY request_date
