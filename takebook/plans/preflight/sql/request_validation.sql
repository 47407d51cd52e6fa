WITH reasons AS (
    SELECT request_id, CASE
        WHEN video_path IS NULL THEN 'video_required'
        WHEN image_path IS NULL THEN 'image_required'
        WHEN NOT video_exists THEN 'video_not_found'
        WHEN NOT image_exists THEN 'image_not_found'
        WHEN v.probe_id IS NULL OR v.reject_reason IS NOT NULL THEN 'video_unreadable'
        WHEN i.probe_id IS NULL OR i.reject_reason IS NOT NULL THEN 'image_unreadable'
        WHEN NOT start_ok THEN 'bad_start'
        WHEN NOT duration_ok THEN 'bad_duration'
        WHEN NOT timeout_ok THEN 'bad_timeout'
        WHEN NOT clip_ok THEN 'empty_clip'
        WHEN NOT ratio_ok THEN 'bad_ratio' END AS reason
    FROM request_paths
    JOIN request_options USING (request_id)
    LEFT JOIN trim_plan USING (request_id)
    LEFT JOIN video_probe_ingest v ON v.file_path = video_path
    LEFT JOIN image_probe_ingest i ON i.file_path = image_path
)
SELECT request_id, reason IS NULL AS accepted, reason AS reject_reason FROM reasons
