SELECT request_id, generate_subscripts(warnings, 1)::INTEGER AS warning_no,
       unnest(warnings)[1] AS code, unnest(warnings)[2] AS message
FROM assessments
WHERE basis = 'prepared'
