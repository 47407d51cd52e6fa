WITH tried AS (
    SELECT task IS NULL AS failed, avg((task IS NULL)::INTEGER) OVER () AS overall,
           list_distinct(list_transform(warnings, lambda text: string_split(text, '. ')[1])) AS kinds
    FROM archived_runs
    WHERE preflight IS NOT NULL AND coalesce(task, task_failed) IS NOT NULL
)
SELECT warning_kind, count(*) AS run_count, count(*) FILTER (failed) AS failed_count,
       failed_count / run_count AS failure_rate, failure_rate / nullif(max(overall), 0) AS lift
FROM (SELECT *, unnest(CASE WHEN len(kinds) > 0 THEN kinds ELSE ['(none)'] END) AS warning_kind FROM tried)
GROUP BY warning_kind
