WITH moments AS (
    SELECT DISTINCT run_id, modified_at AS moment FROM file_versions
), sought AS (
    SELECT *, unnest(['task.json', 'request.failed.json', 'task.failed.json']) AS result_file FROM moments
), in_force AS (
    SELECT s.*, doc
    FROM sought s LEFT JOIN file_versions v ON v.run_id = s.run_id AND file_name = result_file AND modified_at <= moment
    QUALIFY row_number() OVER (PARTITION BY s.run_id, moment, result_file ORDER BY modified_at DESC, entry_id DESC) = 1
), statuses AS (
    SELECT run_id, moment, CASE WHEN count(doc) FILTER (result_file = 'task.json') > 0 THEN 'succeeded'
                                WHEN count(doc) > 0 THEN 'failed' ELSE 'preflight_only' END AS status
    FROM in_force
    GROUP BY run_id, moment
), changes AS (
    SELECT * FROM statuses QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY run_id ORDER BY moment)
)
SELECT run_id, (row_number() OVER in_time)::INTEGER AS period_no, status, moment AS valid_from,
       lead(moment) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY run_id ORDER BY moment)
