SELECT coalesce(v.codec, 'unknown') AS codec,
       CASE WHEN width IS NULL OR height IS NULL THEN 'unknown' WHEN height < width THEN 'landscape'
            WHEN height = width THEN 'square' ELSE 'upright' END AS shape,
       CASE WHEN duration_seconds IS NULL THEN 'unknown' WHEN duration_seconds < 3 THEN 'too_short'
            WHEN duration_seconds > 30 THEN 'too_long' WHEN duration_seconds BETWEEN 4 AND 10 THEN 'advised'
            ELSE 'usable' END AS length_band,
       count(*) AS file_count, count(*) FILTER (duration_seconds > 6) AS auto_trim_count,
       coalesce(sum(duration_seconds), 0) AS total_seconds, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       median(frame_rate) AS median_frame_rate
FROM video_probe_ingest v
WHERE reject_reason IS NULL
GROUP BY 1, 2, 3
