WITH attempts AS (
    SELECT *, row_number() OVER in_order AS place, lag(run_id) OVER in_order AS previous_run_id,
           lag(status) OVER in_order AS previous_status,
           [CASE WHEN source_image IS DISTINCT FROM lag(source_image) OVER in_order THEN 'image' END,
            CASE WHEN auto_crop_applied IS DISTINCT FROM lag(auto_crop_applied) OVER in_order THEN 'crop' END,
            CASE WHEN trim_start_seconds IS DISTINCT FROM lag(trim_start_seconds) OVER in_order
                   OR trim_duration_seconds IS DISTINCT FROM lag(trim_duration_seconds) OVER in_order THEN 'trim' END,
            CASE WHEN ratio IS DISTINCT FROM lag(ratio) OVER in_order THEN 'ratio' END] AS changed
    FROM archived_runs
    WHERE created_at IS NOT NULL AND source_video IS NOT NULL
    WINDOW in_order AS (PARTITION BY source_video ORDER BY created_at, run_id)
)
SELECT run_id, source_video, place::INTEGER AS attempt_no, status, previous_run_id, previous_status,
       CASE WHEN place > 1 THEN concat_ws(',', changed[1], changed[2], changed[3], changed[4]) END AS changes,
       CASE WHEN place > 1 THEN list_count(changed)::INTEGER END AS change_count
FROM attempts
