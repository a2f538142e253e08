WITH numbered AS (
    SELECT row_number() OVER () AS number, doc_id, held_out, text FROM documents
), tokens AS (
    SELECT number, doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), ' end ')) AS token
    FROM numbered
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(coalesce(sum(seen), 0) AS BIGINT) AS train_tokens, count(*) AS words FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + words + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY number, doc_id, held_out, train_tokens
