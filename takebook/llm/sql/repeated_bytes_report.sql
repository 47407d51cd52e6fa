-- What is left of each document without the strings of 100 bytes that also start earlier. A byte is two hex digits.
WITH texts AS (
    SELECT doc_id, strlen(coalesce(text, '')) AS n_bytes, hex(coalesce(text, '')) AS digits FROM documents
), pieces AS (
    SELECT doc_id, first, digits[2 * first + 1:2 * (first + 199)] AS digits
    FROM (SELECT *, unnest(range(0, n_bytes - 99, 100)) AS first FROM texts)
), later AS (
    SELECT doc_id, first + step AS place
    FROM (SELECT *, unnest(range(len(digits) // 2 - 99)) AS step FROM pieces)
    QUALIFY row_number() OVER (PARTITION BY md5_number(digits[2 * step + 1:2 * step + 200]) ORDER BY doc_id, place) > 1
), stretches AS (
    SELECT doc_id, place AS till, is_span, lag(place + 100) OVER (PARTITION BY doc_id ORDER BY place) AS since
    FROM (SELECT *, true AS is_span FROM later UNION ALL SELECT doc_id, n_bytes, false FROM texts)
    QUALIFY since IS NULL OR since < till OR NOT is_span
), rests AS (
    SELECT doc_id, n_bytes, count(*) FILTER (is_span) AS n_spans,
           unhex(string_agg(digits[2 * coalesce(since, 0) + 1:2 * till], '' ORDER BY till)) AS kept
    FROM stretches JOIN texts USING (doc_id)
    GROUP BY doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM rests
