SELECT * EXCLUDE (request_id) FROM video_readings WHERE file_path IS NOT NULL
