-- Each request's last call of each kind, and whether it brought what the next step needs.
SELECT c.*, upload_uri,
       error_json IS NULL AND CASE WHEN c.call_kind = 'create_task' THEN task_id ELSE upload_uri END IS NOT NULL
           AS worked
FROM logged_calls c LEFT JOIN upload_uris USING (call_id)
QUALIFY row_number() OVER (PARTITION BY c.request_id, c.call_kind ORDER BY called_at DESC, call_id DESC) = 1
