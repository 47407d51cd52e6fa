WITH reports AS (
    SELECT request_id, [
        'Preflight complete.',
        format('Source video: {}x{}, {}s, {} fps',
               coalesce(source_video_width::VARCHAR, 'NaN'), coalesce(source_video_height::VARCHAR, 'NaN'),
               coalesce(two_decimals(p.source_video.duration_seconds), 'NaN'),
               coalesce(regexp_replace(printf('%.3f', p.source_video.frame_rate), '\.?0{0,3}$', ''), 'unknown')),
        format('Prepared video: {}x{}, {}s',
               coalesce(m.video_width::VARCHAR, 'NaN'), coalesce(m.video_height::VARCHAR, 'NaN'),
               coalesce(two_decimals(m.video_seconds), 'NaN')),
        format('Source image: {}x{}, {}', source_image_width, source_image_height, p.source_image.image_format),
        format('Prepared image: {}x{}, {}', m.image_width, m.image_height, m.image_format),
        'Ratio: ' || a.ratio, 'Auto crop: ' || auto_crop_applied, 'Auto trim: ' || auto_trim_applied,
        CASE WHEN len(warnings) = 0 THEN 'Warnings: none' ELSE 'Warnings:' END
    ] || list_transform(warnings, lambda warning: '- ' || warning[2]) AS lines
    FROM preflight_batch
    JOIN planned_media p USING (request_id)
    JOIN prepared_media m USING (request_id)
    JOIN assessments a USING (request_id)
    WHERE preflight_only AND basis = 'prepared'
)
SELECT request_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line FROM reports
