-- The runs whose task finished, with its fate: the verdict on its result, 'unjudged' or 'task_failed'.
SELECT a.*, CASE WHEN task IS NULL THEN 'task_failed'
                 WHEN verdict IN ('accepted', 'rejected') THEN verdict ELSE 'unjudged' END AS fate
FROM archived_runs a LEFT JOIN review_verdicts USING (run_id)
WHERE task IS NOT NULL OR task_failed IS NOT NULL
