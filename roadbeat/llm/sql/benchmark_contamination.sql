WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(10, len(words)) AS width FROM split WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM split, widths
    WHERE doc_id IS NOT NULL OR width = least(10, len(words))
), hits AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.start, d.start + d.width)) AS position
    FROM windows d JOIN windows b USING (run)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       count(position) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
