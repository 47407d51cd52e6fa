SELECT t.task_id, final_status, count(p.poll_id) AS poll_count,
       bool_or(task_status = 'THROTTLED') IS TRUE AS was_throttled,
       (epoch_us(min(polled_at) FILTER (task_status = 'RUNNING')) - epoch_us(created_at)) / 1e6 AS waiting_seconds,
       (epoch_us(finished_at) - epoch_us(min(polled_at) FILTER (task_status = 'RUNNING'))) / 1e6 AS working_seconds
FROM task_lives t
LEFT JOIN logged_polls p
    ON p.task_id = t.task_id AND (finished_at IS NULL OR (polled_at, p.poll_id) <= (finished_at, t.poll_id))
GROUP BY t.task_id, final_status, created_at, finished_at
