WITH months AS (
    SELECT run_id, date_trunc('month', min(synced_at))::DATE AS first_month,
           date_trunc('month', max(synced_at))::DATE AS last_month
    FROM file_versions
    GROUP BY run_id
), first_files AS (
    SELECT * FROM file_versions JOIN months USING (run_id)
    WHERE date_trunc('month', synced_at)::DATE = first_month
    QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY modified_at DESC, entry_id DESC) = 1
), first_statuses AS (
    SELECT run_id, CASE WHEN count(doc) FILTER (file_name = 'task.json') > 0 THEN 'succeeded'
                        WHEN count(doc) FILTER (file_name <> 'preflight.json') > 0 THEN 'failed'
                        ELSE 'preflight_only' END AS first_status
    FROM first_files
    GROUP BY run_id
)
SELECT run_id, status, created_at, ratio, len(names) AS file_count, first_month, last_month, first_status
FROM archived_runs JOIN months USING (run_id) JOIN first_statuses USING (run_id)
