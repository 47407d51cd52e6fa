SELECT * FROM (
    SELECT run_id, 'warning_count' AS check_name, warning_count::VARCHAR AS stored_value,
           len(list_filter([video_seconds < 3 OR video_seconds > 30, video_height < video_width,
                            image_width < 900 OR image_height < 1100,
                            image_height > 0 AND image_width / image_height > 9e-1], lambda fires: fires))::VARCHAR
               AS expected_value
    FROM archived_runs
    UNION ALL
    SELECT run_id, 'ratio', ratio, (
        SELECT s.ratio FROM supported_ratios s
        ORDER BY try(abs(ln((video_width / video_height) / (ratio_width / ratio_height)))), place LIMIT 1)
    FROM archived_runs
    WHERE video_width > 0 AND video_height > 0
)
WHERE stored_value <> expected_value
