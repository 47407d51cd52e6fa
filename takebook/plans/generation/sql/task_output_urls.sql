WITH answers AS (
    SELECT *, object_in(task_json) AS doc FROM task_finishes WHERE final_status = 'SUCCEEDED'
), places AS (
    SELECT *, string_at(doc, '$.output[0]') AS in_list, string_at(doc, '$.output[0].url') AS in_object,
           string_at(doc, '$.output') AS bare
    FROM answers
)
SELECT task_id, poll_id,
       CASE WHEN in_list IS NOT NULL THEN 'string_list' WHEN in_object IS NOT NULL THEN 'object_list'
            WHEN bare IS NOT NULL THEN 'string' ELSE 'none' END AS output_shape,
       nullif(coalesce(in_list, in_object, bare), '') AS output_url
FROM places
