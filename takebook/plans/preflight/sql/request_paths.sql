SELECT r.request_id, v.path AS video_path, i.path AS image_path,
       EXISTS (SELECT 1 FROM media_files WHERE file_path = v.path) AS video_exists,
       EXISTS (SELECT 1 FROM media_files WHERE file_path = i.path) AS image_exists,
       regexp_matches(i.path, '[^/]\.[hH][eE][iI][cCfF]$') IS TRUE AS needs_normalizing
FROM queued_requests r
LEFT JOIN resolved_arguments v ON v.request_id = r.request_id AND v.role = 'video'
LEFT JOIN resolved_arguments i ON i.request_id = r.request_id AND i.role = 'image'
