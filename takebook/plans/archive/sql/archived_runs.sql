-- Each run with the texts of its records, the names of its files and its preflight values.
SELECT r.run_id, p.doc AS preflight, t.doc AS task, q.doc AS request_failed, f.doc AS task_failed,
       CASE WHEN t.doc IS NOT NULL THEN 'succeeded' WHEN coalesce(q.doc, f.doc) IS NOT NULL THEN 'failed'
            ELSE 'preflight_only' END AS status,
       names, last_modified_at, v.* EXCLUDE (entry_id), coalesce(len(warnings), 0)::INTEGER AS warning_count
FROM (
    SELECT run_id, list_distinct(list(file_name)) AS names, max(modified_at) AS last_modified_at
    FROM file_versions
    GROUP BY run_id
) r
LEFT JOIN current_files p ON p.run_id = r.run_id AND p.file_name = 'preflight.json'
LEFT JOIN current_files t ON t.run_id = r.run_id AND t.file_name = 'task.json'
LEFT JOIN current_files q ON q.run_id = r.run_id AND q.file_name = 'request.failed.json'
LEFT JOIN current_files f ON f.run_id = r.run_id AND f.file_name = 'task.failed.json'
LEFT JOIN preflight_versions v ON v.entry_id = p.entry_id
