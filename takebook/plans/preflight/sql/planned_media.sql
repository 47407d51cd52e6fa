-- The sources of each accepted request, and the measures that its plans lead to.
SELECT request_id, video_path, image_path, i AS source_image, v AS source_video,
       CASE WHEN no_auto_crop THEN frame_width ELSE crop_width END AS image_width,
       CASE WHEN no_auto_crop THEN frame_height ELSE crop_height END AS image_height,
       v.width AS video_width, v.height AS video_height, trim_duration_seconds AS video_seconds
FROM request_validation
JOIN queued_requests USING (request_id)
JOIN request_paths USING (request_id)
JOIN trim_plan USING (request_id)
JOIN video_probe_ingest v ON v.file_path = video_path
JOIN image_probe_ingest i ON i.file_path = image_path
JOIN crop_plan c ON c.file_path = image_path
WHERE accepted
