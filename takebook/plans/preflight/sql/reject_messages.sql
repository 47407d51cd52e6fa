WITH blamed AS (
    SELECT request_id, reject_reason AS reason, split_part(reason, '_', 1) AS kind,
           CASE kind WHEN 'video' THEN video_path WHEN 'image' THEN image_path END AS path
    FROM request_validation JOIN request_paths USING (request_id)
    WHERE NOT accepted
)
SELECT b.request_id, reason AS reject_reason,
       CASE WHEN reason LIKE '%required' THEN '--' || kind || ' is required.'
            WHEN reason LIKE '%not_found' THEN 'The ' || kind || ' file does not exist: ' || path
            WHEN kind = 'video' AND v.reject_reason = 'no_stream' THEN 'No video stream found in ' || path
            WHEN reason LIKE '%unreadable' THEN 'The ' || kind || ' file cannot be read: ' || path
            WHEN reason = 'empty_clip' THEN 'Prepared video duration must be greater than zero.'
            WHEN reason = 'bad_ratio'
                THEN '--ratio must be one of: 1280:720, 720:1280, 960:960, 1104:832, 832:1104, 1584:672'
            ELSE '--' || replace(reason[5:], 'timeout', 'timeoutMinutes') || ' must be a non-negative number.'
       END AS message,
       CASE WHEN reason LIKE '%unreadable' AND p.exit_code <> 0 THEN p.tool_error
            WHEN reason = 'bad_start' THEN trim_start WHEN reason = 'bad_duration' THEN trim_duration
            WHEN reason = 'bad_timeout' THEN timeout_minutes WHEN reason = 'bad_ratio' THEN ratio END AS detail
FROM blamed b
JOIN queued_requests r ON r.request_id = b.request_id
LEFT JOIN deciding_probes p ON p.file_path = path AND p.media_kind = kind
LEFT JOIN video_probe_ingest v ON v.file_path = path
