WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS length,
        unnest([array_to_string(words[p:p + 12], ' ') FOR p IN range(1, greatest(len(words) - 11, 2))]) AS content
    FROM texts
    WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id AS doc_id, length, unnest(range(1, len(words) - length + 2)) AS start,
        unnest([array_to_string(words[p:p + length - 1], ' ') FOR p IN range(1, len(words) - length + 2)]) AS content
    FROM texts JOIN (SELECT DISTINCT length FROM windows) ON length <= len(words)
    WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + runs.length)) AS place
    FROM runs JOIN windows USING (content)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hit_words ON doc_id = id
WHERE NOT is_item
GROUP BY id, n_words
