SELECT request_id, strftime(requested_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS created_text,
       string_split(path, '/')[-1] AS run_id, path AS run_dir, count(*) OVER (PARTITION BY path) AS dir_requests
FROM resolved_arguments
WHERE role = 'folder'
