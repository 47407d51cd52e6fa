WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS of_its_kind FROM current_files WHERE doc IS NOT NULL
), outer_members AS (
    SELECT run_id, file_name, of_its_kind, m.key AS field_path, m.value AS member, m.type AS found
    FROM records, json_each(doc) m
), fields AS (
    SELECT run_id, file_name, of_its_kind, field_path, found FROM outer_members
    UNION ALL
    SELECT run_id, file_name, of_its_kind, field_path || '.' || m.key, m.type
    FROM outer_members, json_each(member) m
    WHERE found = 'OBJECT'
)
SELECT file_name, field_path,
       CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found SIMILAR TO 'U?BIGINT|DOUBLE' THEN 'number'
            ELSE lower(found) END AS json_type,
       count(DISTINCT run_id) AS record_count, count(DISTINCT run_id) / max(of_its_kind) AS record_share
FROM fields
GROUP BY 1, 2, 3
