SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS list_rank,
       row_number() OVER (ORDER BY run_id COLLATE en DESC, encode(run_id) DESC) AS locale_rank,
       CASE status WHEN 'succeeded' THEN 'Succeeded' WHEN 'failed' THEN 'Failed' ELSE 'Preflight only' END
           AS status_label,
       coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), 'Unknown timestamp') AS created_text
FROM archived_runs
