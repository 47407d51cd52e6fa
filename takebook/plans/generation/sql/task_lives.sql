SELECT *, epoch_us(finished_at) - epoch_us(created_at) AS elapsed_micros
FROM task_creations LEFT JOIN task_finishes USING (task_id)
