WITH RECURSIVE dated AS (
    SELECT run_id, created_at, string_split(source_video, '/') AS video_steps,
           string_split(source_image, '/') AS image_steps
    FROM archived_runs
    WHERE created_at IS NOT NULL
), parents AS (
    SELECT c.run_id, coalesce(v.run_id, i.run_id) AS parent_run_id
    FROM dated c
    LEFT JOIN dated v
        ON v.run_id = CASE WHEN c.video_steps[-3] = 'runs' THEN c.video_steps[-2] END AND v.created_at < c.created_at
    LEFT JOIN dated i
        ON i.run_id = CASE WHEN c.image_steps[-3] = 'runs' THEN c.image_steps[-2] END AND i.created_at < c.created_at
), descent AS (
    SELECT run_id, parent_run_id, run_id AS root_run_id, 0 AS depth FROM parents WHERE parent_run_id IS NULL
    UNION ALL
    SELECT p.run_id, p.parent_run_id, root_run_id, depth + 1 FROM descent d JOIN parents p ON p.parent_run_id = d.run_id
)
SELECT *, count(*) OVER (PARTITION BY root_run_id) AS family_runs FROM descent
