WITH good AS (
    SELECT DISTINCT file_path, {'at': in_utc(probed_at), 'id': probe_id, 'output': tool_output} AS probe
    FROM image_probes
    WHERE exit_code = 0
), matched AS (
    SELECT request_id, requested_at, max(probe) FILTER (probe['at'] <= requested_at) AS in_force, max(probe) AS newest,
           count(*) FILTER (probe['at'] > requested_at) AS later_probes
    FROM resolved_arguments LEFT JOIN good ON file_path = path
    WHERE role = 'image'
    GROUP BY request_id, requested_at
)
SELECT request_id, in_force['id'] AS probe_id, (epoch_us(requested_at) - epoch_us(in_force['at'])) / 1e6 AS age_seconds,
       later_probes,
       CASE WHEN probe_id IS NOT NULL THEN in_force['output'] IS DISTINCT FROM newest['output'] END AS changed_since
FROM matched
