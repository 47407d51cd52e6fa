-- Every version of every entry of a run, with its text as `doc` if it is a sound record.
SELECT DISTINCT entry_id, run_folder AS run_id, file_name, size_bytes, in_utc(modified_at) AS modified_at,
       in_utc(synced_at) AS synced_at, file_text,
       file_name IN ('preflight.json', 'task.json', 'request.failed.json', 'task.failed.json') AS is_record_file,
       CASE WHEN is_record_file THEN object_in(file_text) END AS doc
FROM run_files
WHERE run_folder IS NOT NULL
