SELECT DISTINCT * REPLACE (in_utc(polled_at) AS polled_at),
       (task_status IN ('SUCCEEDED', 'FAILED', 'CANCELLED')) IS TRUE AS is_final
FROM task_polls
