WITH errors AS (
    SELECT *, CASE WHEN strict_type(error_json) IN ('VARCHAR', 'OBJECT') THEN error_json END AS doc
    FROM logged_calls
    WHERE error_json IS NOT NULL
)
SELECT call_id, request_id, coalesce(string_at(doc, '$.name'), 'Error') AS error_name,
       coalesce(string_at(doc, '$.message'), string_at(doc, '$'), error_json) AS error_message,
       int_at(doc, '$.status') AS error_status, string_at(doc, '$.stack') AS error_stack,
       (json_type(doc, '$.error') <> 'NULL') IS TRUE AS has_detail,
       CASE WHEN has_detail THEN json_extract(doc, '$.error')::VARCHAR END AS error_detail
FROM errors
