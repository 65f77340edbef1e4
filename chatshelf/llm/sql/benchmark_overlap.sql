WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
items AS (SELECT item_id, words, least(len(words), 10) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0),
item_windows AS (
    SELECT DISTINCT item_id, unnest(
        [array_to_string(words[p:p + width - 1], ' ') FOR p IN range(1, len(words) - width + 2)]
    ) AS passage
    FROM items
),
document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(
        [array_to_string(words[p:p + width - 1], ' ') FOR p IN range(1, len(words) - width + 2)]
    ) AS passage
    FROM worded, (SELECT DISTINCT width FROM items)
    WHERE doc_id IS NOT NULL
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM document_windows JOIN item_windows USING (passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
