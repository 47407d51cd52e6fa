SELECT task_id, request_id, called_at AS created_at
FROM logged_calls
WHERE call_kind = 'create_task' AND task_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY called_at, call_id) = 1
