SELECT run_id, preflight IS NOT NULL AS has_preflight, task IS NOT NULL AS has_task,
       request_failed IS NOT NULL AS has_request_failed, task_failed IS NOT NULL AS has_task_failed, status,
       CASE WHEN status = 'preflight_only' AND preflight_only IS NOT TRUE THEN 'incomplete' END AS status_detail
FROM archived_runs
