-- The payload shown for each run, before it is indented.
SELECT run_id, CASE WHEN task IS NOT NULL THEN 'success' WHEN request_failed IS NOT NULL THEN 'request_failed'
                    WHEN task_failed IS NOT NULL THEN 'task_failed' ELSE 'none' END AS payload_kind,
       coalesce(task, request_failed, task_failed, '{"note":"No API payload for this run."}') AS payload_text
FROM archived_runs
