SELECT p.* EXCLUDE (status_detail), list_contains(names, 'output.mp4') AS has_output, last_modified_at
FROM record_presence p JOIN archived_runs USING (run_id)
