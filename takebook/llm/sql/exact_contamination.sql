-- The words of each document that lie in a run of ten words of a benchmark item, or in all of a shorter one.
WITH words AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM words WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, item_id, width, place, string_agg(word, ' ') OVER (
               PARTITION BY doc_id, item_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
           ) AS phrase
    FROM (SELECT doc_id, item_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM words)
    JOIN widths ON doc_id IS NOT NULL OR width = least(length, 10)
    QUALIFY place + width - 1 <= length
), hits AS (
    SELECT d.doc_id, len(list_distinct(flatten(list(range(d.place, d.place + d.width))))) AS n_hit,
           list_sort(list(DISTINCT i.item_id)) AS items
    FROM phrases d JOIN phrases i USING (phrase)
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
    GROUP BY d.doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
