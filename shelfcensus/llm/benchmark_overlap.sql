WITH split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), windows AS (
    SELECT
        item_id::VARCHAR AS item,
        least(len(words), 10) AS size,
        unnest([words[n:n + 9] FOR n IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM split
    WHERE is_item AND len(words) > 0
), placed AS (
    SELECT doc_id, size, unnest([{'start': n, 'phrase': words[n:n + size - 1]} FOR n IN generate_series(1, len(words))]) AS run
    FROM split, (SELECT DISTINCT size FROM windows)
    WHERE is_item IS NULL
), hits AS (
    SELECT doc_id, item, unnest(range(run.start, run.start + size)) AS position
    FROM placed JOIN windows USING (size)
    WHERE run.phrase = phrase
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT position) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE is_item IS NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
