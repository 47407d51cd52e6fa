WITH reviewed AS (
    SELECT verdict, coalesce(s.ratio, 'unknown') AS shape, coalesce(auto_crop_applied::VARCHAR, 'unknown') AS cropped,
           coalesce(auto_trim_applied::VARCHAR, 'unknown') AS trimmed
    FROM review_verdicts JOIN archived_runs r USING (run_id) LEFT JOIN supported_ratios s ON s.ratio = r.ratio
    WHERE verdict <> 'unreviewed'
)
SELECT coalesce(shape, 'all') AS ratio, coalesce(cropped, 'all') AS auto_crop, coalesce(trimmed, 'all') AS auto_trim,
       count(*) AS reviewed_count, count(*) FILTER (verdict = 'accepted') AS accepted_count,
       accepted_count / reviewed_count AS acceptance_rate
FROM reviewed
GROUP BY CUBE (shape, cropped, trimmed)
HAVING reviewed_count > 0
