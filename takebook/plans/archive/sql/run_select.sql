WITH asked AS (
    SELECT asked_id, asked_id <> '' AND asked_id IN (SELECT run_id FROM archived_runs) AS is_match
    FROM (SELECT unnest(['latest', 'LATEST', 'no-such-run', '']) AS asked_id)
), chosen AS (
    SELECT *, CASE WHEN is_match THEN asked_id ELSE (SELECT max(run_id) FROM archived_runs) END AS run_id FROM asked
)
SELECT asked_id, is_match, run_id, status, warning_count, output_video_link FROM chosen JOIN run_catalog USING (run_id)
