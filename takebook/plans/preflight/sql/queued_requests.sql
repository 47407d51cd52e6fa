-- One row per request, with unset flags as false.
SELECT DISTINCT * REPLACE (
    in_utc(requested_at) AS requested_at,
    preflight_only IS TRUE AS preflight_only,
    no_auto_crop IS TRUE AS no_auto_crop,
    no_auto_trim IS TRUE AS no_auto_trim,
    has_api_key IS TRUE AS has_api_key
)
FROM run_requests
