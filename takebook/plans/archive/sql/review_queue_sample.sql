WITH candidates AS (
    SELECT run_id, coalesce(ratio, 'unknown') AS ratio
    FROM archived_runs LEFT JOIN review_verdicts USING (run_id)
    WHERE task IS NOT NULL AND list_contains(names, 'output.mp4') AND coalesce(verdict, 'unreviewed') = 'unreviewed'
)
SELECT *, (row_number() OVER (PARTITION BY ratio ORDER BY sha256(run_id)))::INTEGER AS pick_no,
       count(*) OVER (PARTITION BY ratio) AS candidate_count,
       candidate_count / least(candidate_count, 20) AS sample_weight
FROM candidates
QUALIFY pick_no <= 20
