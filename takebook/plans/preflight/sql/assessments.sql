-- The ratio and warnings of each accepted request, once on its planned and once on its prepared media.
WITH measures AS (
    SELECT 'planned' AS basis, request_id, image_width, image_height, video_width, video_height, video_seconds
    FROM planned_media
    UNION ALL
    SELECT 'prepared', request_id, image_width, image_height, video_width, video_height, video_seconds
    FROM prepared_media
), assessed AS (
    SELECT basis, request_id,
           coalesce(ratio_override, (
               SELECT ratio FROM supported_ratios
               ORDER BY CASE WHEN video_width > 0 AND video_height > 0
                             THEN abs(ln((video_width / video_height) / (ratio_width / ratio_height))) END, place
               LIMIT 1)) AS ratio,
           list_filter([
               CASE WHEN video_seconds < 3 OR video_seconds > 30 THEN ['duration',
                   'Reference video should be between 3 and 30 seconds. Current duration: '
                   || two_decimals(video_seconds) || 's.'] END,
               CASE WHEN video_height < video_width THEN ['landscape',
                   'Reference video is landscape. A vertical talking-head clip usually works better for this test.']
               END,
               CASE WHEN image_width < 900 OR image_height < 1100 THEN ['small_image',
                   'Prepared image is relatively small. A larger portrait crop would usually transfer better.'] END,
               CASE WHEN image_width / image_height > 9e-1 THEN ['wide_image',
                   'Prepared image is still wide. A tighter portrait crop often works better for this model.'] END
           ], lambda warning: warning IS NOT NULL) AS warnings
    FROM measures JOIN request_options USING (request_id)
)
SELECT *, coalesce(array_to_string(list_transform(warnings, lambda warning: warning[1]), ','), '') AS warning_codes
FROM assessed
