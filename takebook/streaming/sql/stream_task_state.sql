WITH ranked AS (
    SELECT *, object_in(task_json) AS doc,
           task_status IS NOT NULL AND row_number() OVER (
               PARTITION BY task_id ORDER BY task_status IS NULL, polled_at DESC, poll_id DESC) = 1 AS is_last
    FROM logged_polls
)
SELECT task_id, coalesce(final_status, max(task_status) FILTER (is_last)) AS task_status,
       coalesce(finished_at, max(polled_at) FILTER (is_last)) AS status_at, final_status IS NOT NULL AS is_final,
       max(number_at(doc, '$.progress')) AS max_progress, min(polled_at) AS first_polled_at,
       max(polled_at) AS last_polled_at
FROM ranked LEFT JOIN task_finishes USING (task_id)
GROUP BY task_id, final_status, finished_at
