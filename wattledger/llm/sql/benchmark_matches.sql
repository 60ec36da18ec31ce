WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), frequencies AS (
    SELECT is_document, id, term, count(*) AS tf
    FROM texts, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS found(term)
    GROUP BY ALL
), held AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS n_docs, sum(tf) OVER () AS n_terms
    FROM frequencies
    WHERE is_document
), scored AS (
    SELECT asked.id AS item_id, doc_id,
           sum(asked.tf * floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * held.tf // (1000 * held.tf + 8 * (25 + 75 * n * n_docs // n_terms)))
           )::BIGINT AS score
    FROM frequencies AS asked JOIN held USING (term)
    WHERE NOT is_document
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
