SELECT run_id, 'success_without_output' AS finding
FROM archived_runs WHERE task IS NOT NULL AND NOT list_contains(names, 'output.mp4')
UNION
SELECT run_id, 'output_without_success' FROM archived_runs WHERE task IS NULL AND list_contains(names, 'output.mp4')
UNION
SELECT run_id, 'success_and_failure'
FROM archived_runs WHERE task IS NOT NULL AND coalesce(request_failed, task_failed) IS NOT NULL
UNION
SELECT run_id, 'result_without_preflight' FROM archived_runs WHERE status <> 'preflight_only' AND preflight IS NULL
UNION
SELECT run_id, 'stale_result' FROM current_files p JOIN current_files r USING (run_id)
WHERE p.file_name = 'preflight.json' AND p.doc IS NOT NULL AND r.doc IS NOT NULL AND r.modified_at < p.modified_at
UNION
SELECT run_id, 'prepared_file_missing'
FROM archived_runs WHERE preflight IS NOT NULL AND NOT list_has_all(names, ['prepared-image.jpg', 'prepared-video.mp4'])
UNION
SELECT run_id, 'prepared_size_differs' FROM archived_runs JOIN artifact_manifest USING (run_id)
WHERE size_bytes <> CASE slot WHEN 'prepared_image' THEN image_bytes WHEN 'prepared_video' THEN video_bytes END
UNION
SELECT run_id, 'empty_artifact' FROM artifact_manifest WHERE slot IS NOT NULL AND size_bytes = 0
