SELECT t.*, polled_at AS finished_at, task_status AS final_status, poll_id IS NULL AS timed_out
FROM task_creations t
LEFT JOIN logged_polls p
    ON p.task_id = t.task_id AND is_final AND polled_at BETWEEN created_at AND created_at + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY t.task_id ORDER BY polled_at, poll_id) = 1
