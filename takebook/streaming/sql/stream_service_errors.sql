SELECT period_start, call_kind, count(*) AS call_count, count(error_json) AS error_count,
       count(*) FILTER (http_status = 403) AS denied_count, count(*) FILTER (http_status = 429) AS throttled_count,
       error_count / call_count AS error_rate
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, called_at) - to_minutes(unnest([0, 15, 30, 45])) AS period_start
      FROM logged_calls)
GROUP BY period_start, call_kind
