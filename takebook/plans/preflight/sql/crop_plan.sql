WITH sized AS (
    SELECT *, greatest(width, height) AS longer,
           regexp_matches(file_path, '[^/]\.[hH][eE][iI][cCfF]$') AND longer > 2400 AS shrunk
    FROM image_readings
    WHERE file_path IS NOT NULL AND reject_reason IS NULL
)
SELECT file_path,
       CASE WHEN shrunk THEN greatest(round(width * 2400e0 / longer), 1) ELSE width END::INTEGER AS frame_width,
       CASE WHEN shrunk THEN greatest(round(height * 2400e0 / longer), 1) ELSE height END::INTEGER AS frame_height,
       greatest(1, least(frame_width, round(least(frame_width * 74e-2, frame_height * 8e-1))))::INTEGER AS crop_width,
       greatest(1, least(frame_height, round(crop_width / 8e-1)))::INTEGER AS crop_height,
       round((frame_width - crop_width) / 2e0)::INTEGER AS crop_x,
       round((frame_height - crop_height) * 18e-2)::INTEGER AS crop_y
FROM sized
