WITH numbers AS (
    SELECT DISTINCT unnest([trim_start_seconds, trim_duration_seconds]) AS number FROM archived_runs
), parts AS (
    SELECT number, split_part(abs(number)::VARCHAR, 'e', 1) AS mantissa, replace(mantissa, '.', '') AS digits,
           try_cast(split_part(number::VARCHAR, 'e', 2) AS INTEGER) AS exponent
    FROM numbers
), printed AS (
    SELECT number, CASE WHEN number < 0 THEN '-' ELSE '' END
               || CASE WHEN exponent < 0 THEN '0.' || repeat('0', -exponent - 1) || digits
                       WHEN exponent > 0 THEN rpad(digits, exponent + 1, '0')
                       ELSE regexp_replace(mantissa, '\.0$', '') END AS words
    FROM parts
)
SELECT run_id, unnest([1, 2, 3, 4, 5, 6]) AS line_no,
       unnest(['Ratio', 'Source video', 'Source image', 'Prepared trim', 'Auto crop', 'Auto trim']) AS item_label,
       coalesce(unnest([ratio, source_video, source_image, s.words || 's for ' || d.words || 's',
                        (auto_crop_applied IS TRUE)::VARCHAR, (auto_trim_applied IS TRUE)::VARCHAR]), '—') AS item_value
FROM archived_runs
LEFT JOIN printed s ON s.number = trim_start_seconds
LEFT JOIN printed d ON d.number = trim_duration_seconds
