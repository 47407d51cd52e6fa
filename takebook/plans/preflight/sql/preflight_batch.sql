SELECT request_id, run_id, video_path AS source_video, image_path AS source_image, preflight_only,
       NOT no_auto_crop AS auto_crop_applied, auto_trim_applied, trim_start_seconds, trim_duration_seconds,
       image_width, image_height, video_width, video_height, video_seconds,
       NOT (image_measured AND video_measured) AS prepared_is_planned, a.ratio, warning_codes
FROM prepared_media
JOIN queued_requests USING (request_id)
JOIN request_paths USING (request_id)
JOIN run_id_assign USING (request_id)
JOIN trim_plan USING (request_id)
JOIN assessments a USING (request_id)
WHERE basis = 'prepared'
