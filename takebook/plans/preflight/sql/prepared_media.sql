SELECT p.request_id, source_image.width AS source_image_width, source_image.height AS source_image_height,
       source_video.width AS source_video_width, source_video.height AS source_video_height,
       i.probe_id IS NOT NULL AS image_measured,
       coalesce(i.width, p.image_width) AS image_width,
       coalesce(i.height, p.image_height) AS image_height,
       coalesce(i.image_format, 'jpeg') AS image_format,
       v.probe_id IS NOT NULL AS video_measured,
       CASE WHEN video_measured THEN v.width ELSE p.video_width END AS video_width,
       CASE WHEN video_measured THEN v.height ELSE p.video_height END AS video_height,
       CASE WHEN video_measured THEN v.duration_seconds ELSE p.video_seconds END AS video_seconds
FROM planned_media p
LEFT JOIN image_readings i ON i.request_id = p.request_id AND i.reject_reason IS NULL
LEFT JOIN video_readings v ON v.request_id = p.request_id AND v.reject_reason IS NULL
