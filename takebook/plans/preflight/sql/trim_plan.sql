SELECT request_id, v.duration_seconds AS source_seconds,
       (trim_start IS NULL AND trim_duration IS NULL AND NOT no_auto_trim AND source_seconds > 6) IS TRUE
           AS auto_trim_applied,
       CASE WHEN auto_trim_applied THEN (source_seconds - 5) / 2 ELSE coalesce(start_seconds, 0) END
           AS trim_start_seconds,
       CASE WHEN auto_trim_applied THEN 5
            WHEN o.duration_seconds IS NOT NULL THEN o.duration_seconds
            WHEN source_seconds IS NOT NULL THEN greatest(0, source_seconds - trim_start_seconds) END
           AS trim_duration_seconds,
       (trim_duration_seconds > 0) IS TRUE AS clip_ok
FROM queued_requests
JOIN request_paths USING (request_id)
JOIN request_options o USING (request_id)
JOIN video_probe_ingest v ON v.file_path = video_path
WHERE v.reject_reason IS NULL AND start_ok AND duration_ok
