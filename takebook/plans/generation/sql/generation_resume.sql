SELECT request_id, outcome,
       CASE WHEN outcome = 'pending' THEN first_missing WHEN final_status IS NULL THEN 'poll'
            WHEN p.output_url IS NOT NULL THEN 'download' ELSE 'close' END AS next_action,
       CASE WHEN outcome <> 'pending' THEN task_id END AS task_id, image_uri, video_uri,
       CASE WHEN next_action = 'download' THEN p.output_url END AS output_url
FROM request_progress p
WHERE outcome IN ('pending', 'timed_out', 'download_failed')
