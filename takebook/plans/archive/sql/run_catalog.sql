WITH links AS (
    SELECT run_id, max(link) FILTER (slot = 'prepared_image') AS prepared_image_link,
           max(link) FILTER (slot = 'normalized_image') AS normalized_image_link,
           max(link) FILTER (slot = 'prepared_video') AS prepared_video_link,
           max(link) FILTER (slot = 'output_video') AS output_video_link,
           max(link) FILTER (slot = 'review') AS review_link
    FROM artifact_manifest
    GROUP BY run_id
)
SELECT run_id, status, created_at, ratio, source_video, source_image, auto_crop_applied, auto_trim_applied,
       trim_start_seconds, trim_duration_seconds, image_width, image_height, video_seconds, warning_count,
       string_at(task, '$.taskId') AS task_id, string_at(task, '$.outputUrl') AS output_url, links.* EXCLUDE (run_id)
FROM archived_runs LEFT JOIN links USING (run_id)
