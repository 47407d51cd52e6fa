WITH latest AS (
    SELECT source_video, run_id, source_image, trim_start_seconds AS since, trim_duration_seconds AS seconds,
           since + (seconds - 5) / 2 AS middle, number_at(preflight, '$.video.source.duration') AS length,
           count(*) OVER (PARTITION BY source_video) AS rejected_count
    FROM judged_runs
    WHERE fate = 'rejected' AND since >= 0 AND seconds > 0
      AND source_video NOT IN (SELECT source_video FROM judged_runs
                               WHERE fate = 'accepted' AND source_video IS NOT NULL)
      AND source_video IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_video ORDER BY created_at DESC NULLS LAST, run_id DESC) = 1
), stretches AS (
    SELECT *, lag(to_seconds, 1, 0) OVER in_order AS gap_from, lead(from_seconds) OVER in_order AS gap_to
    FROM take_coverage
    WINDOW in_order AS (PARTITION BY source_video ORDER BY stretch_no)
), untried AS (
    SELECT source_video, coalesce(
               min(to_seconds) FILTER (to_seconds > since
                                       AND least(to_seconds <= gap_to - 5, to_seconds + 5 <= length)),
               max(from_seconds - 5) FILTER (from_seconds <= since AND gap_from <= from_seconds - 5)) AS untried_at
    FROM stretches JOIN latest USING (source_video)
    GROUP BY source_video
), advised AS (
    SELECT *, CASE WHEN seconds > 6 AND NOT EXISTS (
                       SELECT 1 FROM judged_runs j
                       WHERE j.source_video = l.source_video AND j.source_image IS NOT DISTINCT FROM l.source_image
                         AND abs(j.trim_start_seconds - l.middle) < 0.0005 AND round(j.trim_duration_seconds, 3) = 5
                   ) THEN 'shorter_clip'
                   WHEN untried_at IS NOT NULL THEN 'other_timing' ELSE 'other_portrait' END AS change
    FROM latest l JOIN untried USING (source_video)
)
SELECT source_video, run_id AS rejected_run_id, rejected_count, change,
       CASE change WHEN 'shorter_clip' THEN middle WHEN 'other_timing' THEN untried_at ELSE since END
           AS trim_start_seconds,
       CASE WHEN change = 'other_portrait' THEN seconds ELSE 5 END AS trim_duration_seconds,
       CASE WHEN change <> 'other_portrait' THEN source_image END AS source_image
FROM advised
