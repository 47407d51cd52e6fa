SELECT minutes AS timeout_minutes, count(task_id) AS task_count,
       count(*) FILTER (elapsed_micros <= minutes * 6e7) AS in_time,
       count(*) FILTER (elapsed_micros > minutes * 6e7 AND final_status = 'SUCCEEDED') AS lost_successes,
       count(task_id) - count(finished_at) AS never_finished,
       avg(CASE WHEN elapsed_micros <= minutes * 6e7 THEN greatest(elapsed_micros, 0) / 1e6 ELSE minutes * 60 END)
           FILTER (task_id IS NOT NULL) AS mean_wait_seconds
FROM (SELECT unnest([2, 5, 10, 15, 20, 30, 60]) AS minutes) LEFT JOIN task_lives ON true
GROUP BY minutes
