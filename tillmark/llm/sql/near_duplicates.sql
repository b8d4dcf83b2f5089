WITH RECURSIVE texts AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(n_words, 5)
),
sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
),
overlaps_by_pair AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT o.doc_id, o.other_id
    FROM overlaps_by_pair AS o
        JOIN sizes AS a ON a.doc_id = o.doc_id
        JOIN sizes AS b ON b.doc_id = o.other_id
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other_id) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
