WITH failures AS (
    SELECT *, 'request' AS failure_kind, coalesce(int_at(doc, '$.status')::VARCHAR, string_at(doc, '$.name')) AS given,
           string_at(doc, '$.message') AS said
    FROM current_files WHERE file_name = 'request.failed.json'
    UNION ALL
    SELECT *, 'task', coalesce(string_at(doc, '$.failureCode'), string_at(doc, '$.status')), string_at(doc, '$.failure')
    FROM current_files WHERE file_name = 'task.failed.json'
)
SELECT failure_kind, coalesce(given, 'unknown') AS cause,
       regexp_replace(coalesce(said, ''), '[0-9]+', '#', 'g') AS message_pattern, count(*) AS record_count,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen, min(run_id) AS example_run_id
FROM failures
WHERE doc IS NOT NULL
GROUP BY 1, 2, 3
