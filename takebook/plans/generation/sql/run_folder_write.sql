WITH writes AS (
    SELECT run_dir, request_id, requested_at,
           first_value(request_id) OVER (PARTITION BY run_dir ORDER BY requested_at DESC, request_id DESC)
               AS last_request,
           unnest(['preflight.json', record_file,
                   CASE WHEN outcome IN ('preflight_only', 'succeeded') THEN 'review.md' END]) AS file_name
    FROM generation_run JOIN run_id_assign USING (request_id) JOIN queued_requests USING (request_id)
)
SELECT run_dir, file_name, request_id, count(*) OVER (PARTITION BY run_dir, file_name) AS writer_count,
       request_id <> last_request AS left_over
FROM writes
WHERE file_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_dir, file_name ORDER BY requested_at DESC, request_id DESC) = 1
