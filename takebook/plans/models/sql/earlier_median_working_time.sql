-- What the duration model has to beat: the median working time of the tasks before its cut-off date.
SELECT median(working_seconds) AS seconds
FROM task_phase_times JOIN task_creations USING (task_id)
WHERE final_status = 'SUCCEEDED' AND created_at < '2025-07-22'
