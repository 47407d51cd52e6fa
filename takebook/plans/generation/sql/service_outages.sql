WITH flagged AS (
    SELECT request_id, date_trunc('hour', called_at) AS hour_start,
           error_json IS NOT NULL AND (http_status IS NULL OR http_status = 429 OR http_status >= 500) AS is_fault
    FROM logged_calls
), bad_hours AS (
    SELECT hour_start, hour_start - INTERVAL 1 HOUR IS DISTINCT FROM lag(hour_start) OVER (ORDER BY hour_start) AS opens
    FROM flagged
    GROUP BY hour_start
    HAVING count(*) >= 3 AND 2 * count(*) FILTER (is_fault) >= count(*)
), numbered AS (
    SELECT hour_start, sum(opens::INTEGER) OVER (ORDER BY hour_start) AS outage FROM bad_hours
)
SELECT min(hour_start) AS outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end, count(*) AS call_count,
       count(*) FILTER (is_fault) AS fault_count, count(DISTINCT request_id) FILTER (is_fault) AS requests_hit
FROM flagged JOIN numbered USING (hour_start)
GROUP BY outage
