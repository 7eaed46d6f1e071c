"""Reference DuckDB SQL for the deduplication queries, to cross-check results on a small extract."""

REPEATED_PASSAGES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
        )
    ), judged AS (
        SELECT *, length = 20
                  AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
        FROM windows
    ), kept AS (
        FROM judged
        QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
    )
    SELECT doc_id, max(len(words)) AS n_words, n_words - count(word) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        )
        QUALIFY place = 1 OR count(*) OVER ahead = 5
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
            FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
        )
        JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
    ), reached AS (
        SELECT doc_id, doc_id AS one FROM sizes
        UNION
        SELECT doc_id, other FROM reached JOIN links USING (one)
    )
    SELECT doc_id, n_shingles, min(one) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
