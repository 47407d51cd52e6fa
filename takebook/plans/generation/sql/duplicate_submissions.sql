SELECT task_id, request_id, (row_number() OVER alike - 1)::INTEGER AS repeat_no,
       first_value(task_id) OVER alike AS first_task_id,
       (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) / 1e6 AS gap_seconds
FROM task_creations JOIN queued_requests USING (request_id) JOIN request_paths USING (request_id)
WHERE video_path IS NOT NULL AND image_path IS NOT NULL
WINDOW alike AS (PARTITION BY video_path, image_path, trim_start, trim_duration, ratio, no_auto_crop, no_auto_trim
                 ORDER BY created_at, task_id)
QUALIFY repeat_no > 0
