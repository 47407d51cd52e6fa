SELECT path AS file_path, role AS media_kind,
       CASE WHEN probe_id IS NULL THEN 'never_probed' WHEN exit_code <> 0 THEN 'failed'
            WHEN probed_at < modified_at THEN 'stale' END AS reason,
       count(*) AS request_count, min(requested_at) AS first_requested_at
FROM resolved_arguments
JOIN media_files m ON m.file_path = path
LEFT JOIN deciding_probes p ON p.file_path = path AND p.media_kind = role
WHERE role <> 'folder' AND reason IS NOT NULL
GROUP BY 1, 2, 3
