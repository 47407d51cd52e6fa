WITH texts AS (
    SELECT DISTINCT unnest([trim_start, trim_duration, timeout_minutes, '15']) AS typed FROM queued_requests
), cast_texts AS (
    SELECT typed, CASE WHEN stripped(typed) = '' THEN 0
                       WHEN stripped(typed) SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                       THEN try_cast(stripped(typed) AS DOUBLE) END AS number
    FROM texts
), numbers AS (
    SELECT typed, abs(number) AS number FROM cast_texts WHERE number >= 0 AND isfinite(number)
)
SELECT request_id, s.number AS start_seconds, d.number AS duration_seconds, t.number AS timeout_minutes,
       trim_start IS NULL OR s.number IS NOT NULL AS start_ok,
       trim_duration IS NULL OR d.number IS NOT NULL AS duration_ok,
       t.number IS NOT NULL AS timeout_ok,
       offered.ratio AS ratio_override,
       coalesce(r.ratio, '') = '' OR offered.ratio IS NOT NULL AS ratio_ok
FROM queued_requests r
LEFT JOIN numbers s ON s.typed = trim_start
LEFT JOIN numbers d ON d.typed = trim_duration
LEFT JOIN numbers t ON t.typed = coalesce(r.timeout_minutes, '15')
LEFT JOIN supported_ratios offered ON offered.ratio = r.ratio
