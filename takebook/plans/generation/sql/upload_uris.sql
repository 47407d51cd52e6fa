WITH answers AS (
    SELECT *, CASE WHEN strict_type(response_json) IN ('VARCHAR', 'OBJECT') THEN response_json END AS doc
    FROM logged_calls
    WHERE call_kind IN ('upload_image', 'upload_video') AND error_json IS NULL
), candidates AS (
    SELECT *, CASE WHEN json_type(doc) = 'VARCHAR' THEN ['string', string_at(doc, '$')]
                   WHEN json_type(doc, '$.uri') <> 'NULL' THEN ['uri', string_at(doc, '$.uri')]
                   ELSE ['serviceUri', string_at(doc, '$.serviceUri')] END AS candidate
    FROM answers
)
SELECT call_id, request_id, call_kind, nullif(candidate[2], '') AS upload_uri,
       CASE WHEN candidate[2] <> '' THEN candidate[1] END AS uri_source
FROM candidates
