-- The outcome of each accepted request, with all that it got on the way.
SELECT r.request_id, c.task_id, i.upload_uri AS image_uri, v.upload_uri AS video_uri, output_url, final_status,
       CASE WHEN i.call_id IS NULL THEN 'upload_image' WHEN v.call_id IS NULL THEN 'upload_video'
            ELSE 'create_task' END AS first_missing,
       CASE WHEN preflight_only THEN 'preflight_only'
            WHEN NOT has_api_key THEN 'no_key'
            WHEN i.worked IS NULL THEN 'pending' WHEN NOT i.worked THEN 'request_failed'
            WHEN v.worked IS NULL THEN 'pending' WHEN NOT v.worked THEN 'request_failed'
            WHEN c.worked IS NULL THEN 'pending' WHEN NOT c.worked THEN 'request_failed'
            WHEN timed_out THEN 'timed_out'
            WHEN final_status <> 'SUCCEEDED' THEN 'task_failed'
            WHEN output_url IS NULL THEN 'no_output_url'
            WHEN d.http_status BETWEEN 200 AND 299 THEN 'succeeded'
            ELSE 'download_failed' END AS outcome
FROM queued_requests r
JOIN request_validation checked ON checked.request_id = r.request_id AND accepted
LEFT JOIN last_calls i ON i.request_id = r.request_id AND i.call_kind = 'upload_image'
LEFT JOIN last_calls v ON v.request_id = r.request_id AND v.call_kind = 'upload_video'
LEFT JOIN last_calls c ON c.request_id = r.request_id AND c.call_kind = 'create_task'
LEFT JOIN last_calls d ON d.request_id = r.request_id AND d.call_kind = 'download'
LEFT JOIN task_deadlines t ON t.task_id = c.task_id
LEFT JOIN task_output_urls u ON u.task_id = c.task_id
