-- What the deciding probes of source videos and prepared clips say.
WITH parsed AS (
    SELECT *, object_in(tool_output) AS output FROM deciding_probes WHERE media_kind = 'video'
), judged AS (
    SELECT *, CASE WHEN exit_code <> 0 THEN 'probe_failed'
                   WHEN output IS NULL THEN 'bad_json'
                   WHEN json_type(output, '$.streams[0]') IS DISTINCT FROM 'OBJECT' THEN 'no_stream'
           END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN output END AS doc
    FROM parsed
), texts AS (
    SELECT *, string_at(doc, '$.format.duration') AS seconds, string_at(doc, '$.format.size') AS bytes,
           list_transform(
               string_split(coalesce(nullif(string_at(doc, '$.streams[0].avg_frame_rate'), ''),
                                     string_at(doc, '$.streams[0].r_frame_rate')), '/'),
               lambda piece: CASE WHEN piece = '' THEN 0
                                  WHEN piece SIMILAR TO '[0-9]+(\.[0-9]+)?' THEN piece::DOUBLE END) AS rate
    FROM judged
)
SELECT file_path, request_id, probe_id, reject_reason,
       int_at(doc, '$.streams[0].width') AS width, int_at(doc, '$.streams[0].height') AS height,
       string_at(doc, '$.streams[0].codec_name') AS codec,
       CASE WHEN seconds SIMILAR TO '[0-9]+(\.[0-9]+)?' THEN seconds::DOUBLE END AS duration_seconds,
       CASE WHEN bytes SIMILAR TO '[0-9]+' THEN try_cast(bytes AS BIGINT) END AS size_bytes,
       floor(1000 * rate[1] / nullif(rate[2], 0) + 0.5) / 1000 AS frame_rate
FROM texts
