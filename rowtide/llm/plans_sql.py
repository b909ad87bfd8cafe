"""DuckDB SQL for the columns of :mod:`rowtide.llm.plans` that do not depend on a trained model."""

# Split each document into words, lowercasing ASCII letters only.
_WORDS = r"""words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

URL_RULE_MATCHES = """
WITH rules(domain, folder) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(domain || folder, length(domain || folder)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, folder)
) AS rule
FROM parts
"""

# DuckDB has no CRC-32, so the held-out fold is supplied as the table held_out_ids. A space is the end-of-text token.
WORD_FREQUENCY_SCORES = f"""
WITH {_WORDS}, tokens AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out, unnest(words || [' ']) AS token FROM words
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (SELECT sum(n) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

WORD_PAIR_DUPLICATES = f"""
WITH RECURSIVE {_WORDS}, shingles AS (
    SELECT DISTINCT doc_id,
        unnest(if(len(words) = 1, words, [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingle
    FROM words
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT ours.doc_id AS source, theirs.doc_id AS target
    FROM sized ours JOIN sized theirs USING (shingle)
    GROUP BY source, target, ours.size, theirs.size
    HAVING 100 * count(*) >= 80 * (ours.size + theirs.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, min(other) = doc_id AS kept
FROM reached
GROUP BY doc_id
"""

EXACT_NEIGHBOURS = """
SELECT query.vec_id AS query_id, other.vec_id,
    list_inner_product(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
FROM embeddings query JOIN embeddings other ON query.vec_id != other.vec_id
WHERE query.vec_id % 20 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id) <= 20
"""
