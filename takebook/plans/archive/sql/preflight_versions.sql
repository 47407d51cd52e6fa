-- The values in every sound version of a preflight record.
WITH stamped AS (
    SELECT *, string_at(doc, '$.createdAt') AS stamp, try_strptime(stamp, '%Y-%m-%dT%H:%M:%S.%gZ') AS instant
    FROM file_versions
    WHERE file_name = 'preflight.json' AND doc IS NOT NULL
)
SELECT entry_id, CASE WHEN strftime(instant, '%Y-%m-%dT%H:%M:%S.%gZ') = stamp THEN instant END AS created_at,
       flag_at(doc, '$.preflightOnly') AS preflight_only, string_at(doc, '$.ratio') AS ratio,
       string_at(doc, '$.sourceVideo') AS source_video, string_at(doc, '$.sourceImage') AS source_image,
       flag_at(doc, '$.preparation.autoCropApplied') AS auto_crop_applied,
       flag_at(doc, '$.preparation.autoTrimApplied') AS auto_trim_applied,
       number_at(doc, '$.preparation.trimStartSeconds') AS trim_start_seconds,
       number_at(doc, '$.preparation.trimDurationSeconds') AS trim_duration_seconds,
       int_at(doc, '$.image.prepared.width') AS image_width, int_at(doc, '$.image.prepared.height') AS image_height,
       int_at(doc, '$.video.prepared.width') AS video_width, int_at(doc, '$.video.prepared.height') AS video_height,
       number_at(doc, '$.video.prepared.duration') AS video_seconds,
       bigint_at(doc, '$.image.prepared.sizeBytes') AS image_bytes,
       bigint_at(doc, '$.video.prepared.sizeBytes') AS video_bytes,
       list_transform(json_extract(doc, '$.warnings[*]'), lambda item: string_at(item, '$')) AS warnings
FROM stamped
