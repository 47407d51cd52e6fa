WITH rejected AS (
    SELECT * FROM review_verdicts WHERE verdict = 'rejected'
), issues AS (
    SELECT run_id, line_kind AS issue_kind, CASE WHEN line_kind = 'note' THEN topic ELSE box_text END AS issue
    FROM review_lines JOIN rejected USING (run_id)
    WHERE line_kind IN ('check', 'note')
    UNION
    SELECT run_id, 'next_step', next_step FROM rejected WHERE next_step IS NOT NULL
)
SELECT issue_kind, issue, count(*) AS review_count, count(*) / (SELECT count(*) FROM rejected) AS review_share,
       (rank() OVER (PARTITION BY issue_kind ORDER BY count(*) DESC))::INTEGER AS issue_rank
FROM issues
GROUP BY issue_kind, issue
