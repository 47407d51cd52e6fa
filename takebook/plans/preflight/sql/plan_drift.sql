WITH compared AS (
    SELECT request_id, image_measured, video_measured,
           (m.video_width = p.video_height AND m.video_height = p.video_width) IS TRUE AS turned,
           unnest(['image_width', 'image_height', 'video_width', 'video_height', 'video_seconds']) AS field_name,
           unnest([p.image_width, p.image_height, p.video_width, p.video_height, p.video_seconds]) AS planned_value,
           unnest([m.image_width, m.image_height, m.video_width, m.video_height, m.video_seconds]) AS measured_value
    FROM planned_media p JOIN prepared_media m USING (request_id)
)
SELECT request_id, field_name, planned_value, measured_value,
       turned AND field_name IN ('video_width', 'video_height') AS is_turned
FROM compared
WHERE abs(measured_value - planned_value) > CASE WHEN field_name = 'video_seconds' THEN 0.25 ELSE 4 END
