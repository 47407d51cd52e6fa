SELECT v.request_id, reject_reason, image_width, image_height, trim_start_seconds, trim_duration_seconds, ratio,
       warning_codes
FROM request_validation v
LEFT JOIN planned_media p ON p.request_id = v.request_id
LEFT JOIN trim_plan t ON t.request_id = p.request_id
LEFT JOIN assessments a ON a.request_id = p.request_id AND basis = 'planned'
