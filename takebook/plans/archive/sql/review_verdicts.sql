SELECT run_id, (count(*) FILTER (line_kind IN ('passed', 'check')))::INTEGER AS checks_total,
       (count(*) FILTER (line_kind = 'passed'))::INTEGER AS checks_passed,
       (count(*) FILTER (line_kind = 'note'))::INTEGER AS note_count,
       arg_min(box_text, line_no) FILTER (line_kind = 'step') AS next_step,
       CASE WHEN checks_passed = 0 AND note_count = 0 AND next_step IS NULL THEN 'unreviewed'
            WHEN checks_total > 0 AND checks_total = checks_passed THEN 'accepted' ELSE 'rejected' END AS verdict
FROM review_lines
GROUP BY run_id
