SELECT run_id, file_name,
       CASE file_name WHEN 'prepared-image.jpg' THEN 'prepared_image'
                      WHEN 'normalized-image.png' THEN 'normalized_image'
                      WHEN 'prepared-video.mp4' THEN 'prepared_video' WHEN 'output.mp4' THEN 'output_video'
                      WHEN 'review.md' THEN 'review' END AS slot,
       '/runs/' || run_id || '/' || file_name AS link,
       CASE lower(regexp_extract(file_name, '[^/]\.([^./]*)$', 1))
            WHEN 'css' THEN 'text/css; charset=utf-8'
            WHEN 'html' THEN 'text/html; charset=utf-8'
            WHEN 'jpeg' THEN 'image/jpeg'
            WHEN 'jpg' THEN 'image/jpeg'
            WHEN 'js' THEN 'application/javascript; charset=utf-8'
            WHEN 'json' THEN 'application/json; charset=utf-8'
            WHEN 'md' THEN 'text/markdown; charset=utf-8'
            WHEN 'mp4' THEN 'video/mp4'
            WHEN 'png' THEN 'image/png'
            ELSE 'application/octet-stream' END AS content_type,
       size_bytes, modified_at
FROM current_files
