-- Every pair of documents with a shingle in common is compared, and all links are followed.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[n + 1:n + 5], ' ')
        FOR n IN range(greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM split
), uses AS MATERIALIZED (
    SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM uses one JOIN uses other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS root FROM links
    UNION
    SELECT partner, root FROM reached JOIN links USING (doc_id) WHERE root < partner
)
SELECT doc_id, len(shingles) AS n_shingles, coalesce(root, doc_id) AS component_id,
    coalesce(root = doc_id, true) AS kept
FROM shingled LEFT JOIN (SELECT doc_id, min(root) AS root FROM reached GROUP BY ALL) USING (doc_id)
