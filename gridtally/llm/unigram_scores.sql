-- The counts and the base score of likelihood_scores. The end token is the empty word.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        -- CRC-32, a bit at a time: 3988292384 is its polynomial, and 4294967295 is all ones.
        coalesce(xor(4294967295, list_reduce(
            [
                (ascii((doc_id::VARCHAR)[n // 8 + 1]) >> (n % 8)) & 1
                FOR n IN range(8 * len(doc_id::VARCHAR))
            ],
            lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384),
            4294967295
        )) % 5 = 1, false) AS held_out,
        list_append(regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ), '') AS words
    FROM documents
), tokens AS MATERIALIZED (
    SELECT row_id, doc_id, held_out, unnest(words) AS word FROM split
), counts AS MATERIALIZED (
    SELECT word, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY word
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
    (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
    sum(log10(
        (coalesce(uses, 0) + 0.5)
        / (SELECT coalesce(sum(uses), 0) + 0.5 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY row_id, doc_id, held_out
