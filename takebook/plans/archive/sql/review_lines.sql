-- The stripped lines of each current checklist, with their section and what kind of line they are.
WITH raw_lines AS (
    SELECT run_id, unnest(string_split(file_text, chr(10))) AS raw_line,
           generate_subscripts(string_split(file_text, chr(10)), 1) AS line_no
    FROM current_files
    WHERE file_name = 'review.md'
), sectioned AS (
    SELECT run_id, line_no, stripped(raw_line) AS line,
           last_value(CASE WHEN starts_with(stripped(raw_line), '## ')
                           THEN substr(stripped(raw_line), 4) END IGNORE NULLS)
               OVER (PARTITION BY run_id ORDER BY line_no) AS section
    FROM raw_lines
), cut AS (
    SELECT *, substr(line, 6) AS behind_box, split_part(substr(line, 3), ':', 1) AS before_colon FROM sectioned
)
SELECT run_id, line_no, stripped(behind_box) AS box_text, stripped(before_colon) AS topic,
       CASE WHEN section = 'Acceptance checks' AND left(line, 5) IN ('- [x]', '- [X]') THEN 'passed'
            WHEN section = 'Acceptance checks' AND left(line, 5) = '- [ ]' THEN 'check'
            WHEN section = 'Next step' AND left(line, 5) IN ('- [x]', '- [X]') THEN 'step'
            WHEN section = 'Failure notes' AND line LIKE '- %:_%' THEN 'note' END AS line_kind
FROM cut
