WITH waits AS (
    SELECT task_id, created_at AS opened, least(finished_at, created_at + INTERVAL 15 MINUTE) AS closed FROM task_lives
), hours AS (
    SELECT *, unnest([date_trunc('hour', opened), date_trunc('hour', opened) + INTERVAL 1 HOUR]) AS hour_start
    FROM waits
), pieces AS (
    SELECT task_id, hour_start, greatest(opened, hour_start) AS since,
           least(closed, hour_start + INTERVAL 1 HOUR) AS till
    FROM hours
    WHERE since < till
), crowds AS (
    SELECT p.hour_start, epoch_us(p.till) - epoch_us(p.since) AS micros, count(*) AS open_at_start
    FROM pieces p JOIN pieces q ON q.hour_start = p.hour_start AND q.since <= p.since AND p.since < q.till
    GROUP BY p.task_id, p.hour_start, p.since, p.till
)
SELECT hour_start, max(open_at_start) AS peak_open, count(*) AS task_count, sum(micros) / 1e6 AS open_seconds
FROM crowds
GROUP BY hour_start
