SELECT request_id, outcome,
       CASE WHEN outcome NOT IN ('preflight_only', 'no_key', 'pending', 'request_failed') THEN task_id END AS task_id,
       CASE WHEN outcome IN ('download_failed', 'succeeded') THEN output_url END AS output_url,
       CASE outcome WHEN 'request_failed' THEN 'request.failed.json' WHEN 'task_failed' THEN 'task.failed.json'
                    WHEN 'succeeded' THEN 'task.json' END AS record_file
FROM request_progress
