SELECT run_id, CASE WHEN list_contains(names, 'output.mp4') THEN 'downloaded'
                    WHEN preflight IS NOT NULL THEN 'preflight'
                    WHEN list_contains(names, 'prepared-video.mp4') THEN 'video_prepared'
                    WHEN list_contains(names, 'prepared-image.jpg') THEN 'image_prepared'
                    WHEN list_contains(names, 'normalized-image.png') THEN 'image_normalized'
                    ELSE 'folder_only' END AS last_stage,
       last_modified_at AS last_activity,
       (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM current_files c WHERE c.run_id = r.run_id) AS held_bytes
FROM archived_runs r
WHERE status = 'preflight_only' AND preflight_only IS NOT TRUE
