-- The numbers that approx_distinct_sources estimates.
SELECT coalesce(in_month, 'all') AS run_month, count(*) AS version_count,
       count(DISTINCT source_video) AS video_count, count(DISTINCT source_image) AS image_count,
       count(DISTINCT [source_video, source_image]) FILTER (source_video || source_image IS NOT NULL) AS pair_count
FROM (SELECT *, strftime(created_at, '%Y-%m') AS in_month FROM preflight_versions WHERE created_at IS NOT NULL)
GROUP BY ROLLUP (in_month)
HAVING count(*) > 0
