WITH files AS (
    SELECT *, strftime(modified_at, '%Y-%m') AS in_month,
           CASE WHEN file_name = 'output.mp4' THEN 'output'
                WHEN file_name IN ('prepared-image.jpg', 'normalized-image.png', 'prepared-video.mp4') THEN 'prepared'
                WHEN is_record_file THEN 'record' WHEN file_name = 'review.md' THEN 'review'
                WHEN starts_with(file_name, 'ql/') THEN 'preview' ELSE 'other' END AS of_kind
    FROM current_files
)
SELECT coalesce(in_month, 'all') AS file_month, coalesce(of_kind, 'all') AS file_kind, count(*) AS file_count,
       count(DISTINCT run_id) AS run_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       max(size_bytes) AS largest_bytes
FROM files
GROUP BY CUBE (in_month, of_kind)
HAVING file_count > 0
