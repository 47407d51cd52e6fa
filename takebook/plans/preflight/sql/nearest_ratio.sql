SELECT file_path, width, height, best.*
FROM video_probe_ingest, LATERAL (
    SELECT ratio, ratio_width, ratio_height,
           CASE WHEN width > 0 AND height > 0 THEN abs(ln((width / height) / (ratio_width / ratio_height))) END AS score
    FROM supported_ratios ORDER BY score, place LIMIT 1
) best
WHERE reject_reason IS NULL
