-- The newest probe of each source file, and of each request's prepared image and clip.
SELECT *
FROM (
    SELECT *, 'video' AS media_kind FROM video_probes
    UNION ALL BY NAME SELECT *, 'image' AS media_kind FROM image_probes
    UNION ALL BY NAME SELECT * FROM prepared_probes
)
QUALIFY row_number() OVER (PARTITION BY media_kind, file_path, request_id ORDER BY probed_at DESC, probe_id DESC) = 1
