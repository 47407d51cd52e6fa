SELECT DISTINCT * REPLACE (in_utc(called_at) AS called_at) FROM service_calls
