"""DuckDB equivalents of the text queries that can be expressed in SQL."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_SPACE_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATES = f"""
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256({_LOWERCASE_TEXT}) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY {_LOWERCASE_TEXT})
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id, width, words[start:start + width - 1] AS words
    FROM items, range(1, len(words) - width + 2) AS places(start) WHERE width > 0
), passages AS (
    SELECT row_id, width,
           unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS words
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT row_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM passages JOIN windows USING (width, words)
), totals AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))])
           END AS shingles
    FROM (SELECT doc_id, {_NON_SPACE_WORDS} AS words FROM documents)
), entries AS (
    SELECT row_id, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_id, a.doc_id, a.size, b.row_id, b.doc_id, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT src AS doc_id, dst AS other FROM links
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, len(shingles) AS n_shingles, least(doc_id, smallest) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN (SELECT doc_id, min(other) AS smallest FROM reached GROUP BY ALL) USING (doc_id)
"""
