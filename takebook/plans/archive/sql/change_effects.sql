WITH attempts AS (
    SELECT fate, lag(fate) OVER in_order AS previous_fate,
           [CASE WHEN source_image IS DISTINCT FROM lag(source_image) OVER in_order THEN 'image' END,
            CASE WHEN auto_crop_applied IS DISTINCT FROM lag(auto_crop_applied) OVER in_order THEN 'crop' END,
            CASE WHEN trim_start_seconds IS DISTINCT FROM lag(trim_start_seconds) OVER in_order
                   OR trim_duration_seconds IS DISTINCT FROM lag(trim_duration_seconds) OVER in_order THEN 'trim' END,
            CASE WHEN ratio IS DISTINCT FROM lag(ratio) OVER in_order THEN 'ratio' END] AS changed
    FROM judged_runs
    WHERE created_at IS NOT NULL AND source_video IS NOT NULL
    WINDOW in_order AS (PARTITION BY source_video ORDER BY created_at, run_id)
)
SELECT concat_ws(',', changed[1], changed[2], changed[3], changed[4]) AS changes,
       list_count(changed)::INTEGER AS change_count, count(*) AS retry_count,
       count(*) FILTER (fate <> 'task_failed') AS success_count,
       count(*) FILTER (fate IN ('accepted', 'rejected')) AS judged_count,
       count(*) FILTER (fate = 'accepted') AS good_count,
       success_count / retry_count AS success_rate, good_count / nullif(judged_count, 0) AS acceptance_rate,
       CASE WHEN success_count = 0 THEN 0 ELSE success_rate * acceptance_rate END AS good_rate
FROM attempts
WHERE previous_fate IN ('rejected', 'task_failed')
GROUP BY changes, change_count
