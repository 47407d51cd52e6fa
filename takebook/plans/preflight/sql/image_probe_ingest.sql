SELECT file_path, probe_id, reject_reason, width, height, image_format, size_bytes
FROM image_readings LEFT JOIN media_files USING (file_path)
WHERE file_path IS NOT NULL
