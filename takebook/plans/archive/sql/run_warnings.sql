SELECT run_id, generate_subscripts(warnings, 1)::INTEGER AS warning_no, unnest(warnings) AS message, false AS is_clean
FROM archived_runs
UNION ALL
SELECT run_id, 0, 'No warnings.', true FROM archived_runs WHERE warning_count = 0
