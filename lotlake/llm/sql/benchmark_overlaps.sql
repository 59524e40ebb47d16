WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE item_id IS NOT NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, item_id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
        unnest(list_transform(
            generate_series(1, len(words) - width + 1), lambda i: array_to_string(words[i:i + width - 1], ' ')
        )) AS passage
    FROM texts JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT d.doc_id, i.item_id, unnest(range(d.place, d.place + d.width)) AS word
        FROM windows d JOIN windows i USING (passage)
        WHERE d.doc_id IS NOT NULL AND i.item_id IS NOT NULL
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
