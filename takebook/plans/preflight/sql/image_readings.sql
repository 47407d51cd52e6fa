-- What the deciding probes of source images and prepared images say.
WITH parsed AS (
    SELECT *, try_cast(regexp_extract(tool_output, 'pixelWidth:[ \t\r\n]+([0-9]+)', 1) AS INTEGER) AS across,
           try_cast(regexp_extract(tool_output, 'pixelHeight:[ \t\r\n]+([0-9]+)', 1) AS INTEGER) AS down,
           regexp_extract(tool_output, 'format:[ \t\r\n]+([^ \t\r\n][^\r\n]*)', 1) AS named,
           (exit_code = 0 AND across > 0 AND down > 0) IS TRUE AS usable
    FROM deciding_probes
    WHERE media_kind = 'image'
)
SELECT file_path, request_id, probe_id,
       CASE WHEN exit_code <> 0 THEN 'probe_failed' WHEN NOT usable THEN 'no_size' END AS reject_reason,
       CASE WHEN usable THEN across END AS width, CASE WHEN usable THEN down END AS height,
       CASE WHEN usable THEN coalesce(nullif(stripped(named), ''), 'unknown') END AS image_format
FROM parsed
