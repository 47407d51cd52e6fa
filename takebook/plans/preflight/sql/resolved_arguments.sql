-- The absolute path of each request's video, image and run folder, where it names one.
WITH labelled AS (
    SELECT *, trim(regexp_replace(lower(replace(run_label, 'İ', 'i?')), '[^a-z0-9_-]+', '-', 'g'), '-') AS safe_label
    FROM queued_requests
), arguments AS (
    SELECT request_id, requested_at, work_dir, unnest(['video', 'image', 'folder']) AS role,
           unnest([video_arg, image_arg, coalesce(nullif(output_dir, ''), concat(
               'runs/', strftime(requested_at, '%Y-%m-%dT%H-%M-%S-%gZ'), '-' || nullif(safe_label, '')))]) AS argument
    FROM labelled
), segmented AS (
    SELECT *, list_filter(string_split(CASE WHEN argument LIKE '/%' THEN '' ELSE work_dir || '/' END || argument, '/'),
                          lambda step: step NOT IN ('', '.')) AS steps
    FROM arguments
    WHERE argument <> ''
)
SELECT request_id, requested_at, role,
       coalesce(nullif(list_reduce(list_prepend('', steps), lambda kept, step:
           CASE WHEN step = '..' THEN regexp_replace(kept, '/[^/]*$', '')
                ELSE kept || '/' || step END), ''), '/') AS path
FROM segmented
