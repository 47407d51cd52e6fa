SELECT coalesce(strftime(created_at, '%Y-%m-%d'), 'unknown') AS created_day, count(*) AS run_count,
       count(preflight) + count(task) + count(request_failed) + count(task_failed) AS record_count,
       sum(strlen(concat(preflight, task, request_failed, task_failed)))::BIGINT AS record_bytes,
       sum(warning_count)::BIGINT AS warning_count, min(run_id) AS least_run_id, max(run_id) AS greatest_run_id
FROM archived_runs
GROUP BY created_day
