WITH days AS (
    SELECT created_at::DATE AS run_date, count(*) AS run_count, count(*) FILTER (status = 'succeeded') AS succeeded,
           count(*) FILTER (status = 'failed') AS failed,
           count(*) FILTER (status = 'preflight_only' AND preflight_only) AS dry_runs
    FROM archived_runs
    WHERE created_at IS NOT NULL
    GROUP BY run_date
)
SELECT *, run_count - succeeded - failed - dry_runs AS incomplete,
       succeeded / nullif(succeeded + failed, 0) AS success_rate,
       sum(succeeded) OVER seven / nullif(sum(succeeded + failed) OVER seven, 0) AS success_rate_7d
FROM days
WINDOW seven AS (ORDER BY run_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
