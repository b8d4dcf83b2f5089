WITH texts AS (
    SELECT doc_id, item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
),
phrases AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([words[i + 1:i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
        WHERE item_id IS NULL
    )
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT *, ahead[1:width] AS phrase FROM windows, (SELECT DISTINCT width FROM phrases))
        JOIN phrases USING (width, phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE item_id IS NULL)
    LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
