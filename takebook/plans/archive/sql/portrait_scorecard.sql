WITH rated AS (
    SELECT source_image, count(DISTINCT source_video) AS take_count, count(*) AS task_count,
           count(*) FILTER (fate <> 'task_failed') AS success_count,
           count(*) FILTER (fate IN ('accepted', 'rejected')) AS judged_count,
           count(*) FILTER (fate = 'accepted') AS good_count,
           success_count / task_count AS success_rate, good_count / nullif(judged_count, 0) AS acceptance_rate,
           CASE WHEN success_count = 0 THEN 0 ELSE success_rate * acceptance_rate END AS good_rate
    FROM judged_runs
    WHERE source_image IS NOT NULL
    GROUP BY source_image
)
SELECT *, CASE WHEN good_rate IS NOT NULL THEN list_product(list_transform(
              [{rate: success_rate, n: task_count}, {rate: acceptance_rate, n: judged_count}],
              lambda s: greatest(0, (s.rate + 1.96 ^ 2 / (2 * s.n)
                                     - 1.96 * sqrt(s.rate * (1 - s.rate) / s.n + 1.96 ^ 2 / (4 * s.n ^ 2)))
                                    / (1 + 1.96 ^ 2 / s.n)))) END AS assured_rate
FROM rated
