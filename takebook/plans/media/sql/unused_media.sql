WITH files AS (
    SELECT *, file_path NOT IN (SELECT path FROM resolved_arguments WHERE role <> 'folder') AS unused FROM media_files
)
SELECT regexp_replace(file_path, '/?[^/]*$', '') AS media_folder, count(*) AS file_count,
       count(*) FILTER (unused) AS unused_count, (sum(size_bytes) FILTER (unused))::BIGINT AS unused_bytes,
       min(in_utc(modified_at)) FILTER (unused) AS oldest_unused_at
FROM files
GROUP BY media_folder
HAVING unused_count > 0
