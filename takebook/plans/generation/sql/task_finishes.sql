SELECT task_id, poll_id, polled_at AS finished_at, task_status AS final_status, task_json
FROM logged_polls
WHERE is_final
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY polled_at, poll_id) = 1
