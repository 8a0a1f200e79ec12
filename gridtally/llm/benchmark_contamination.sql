-- Every window of every item, joined to every stretch of as many words in every document.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_id, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS width, unnest([
        array_to_string(words[n + 1:n + 13], ' ') FOR n IN range(greatest(len(words) - 12, 1))
    ]) AS phrase
    FROM split
    WHERE row_id IS NULL AND len(words) > 0
), stretches AS (
    SELECT row_id, unnest(range(len(words) - width + 1)) AS place, unnest([
        array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)
    ]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE row_id IS NOT NULL
), hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT row_id, item_id, unnest(range(place, place + width)) AS word
        FROM stretches JOIN windows USING (phrase)
    )
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_id)
WHERE row_id IS NOT NULL
