"""Brute-force DuckDB reference SQL for the queries that have an exact result."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_lists_sql(table: str, id_expr: str, text_expr: str, word_pattern: str) -> str:
    return f"SELECT {id_expr} AS id, regexp_extract_all({text_expr}, {word_pattern}) AS w FROM {table}"


def _words(table: str, width: int) -> str:
    """Build SQL that explodes word lists into one row per word.

    Each row has the word's 1-based position (``place``), the text's word count (``n``) and the
    n-gram of up to ``width`` words starting at that position (``run``).
    """
    return f"""
    SELECT *, list(word) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
    FROM (
        SELECT id, len(w) AS n, unnest(range(1, len(w) + 1)) AS place, unnest(w) AS word
        FROM {table})"""


DECONTAMINATION_SQL = f"""
WITH docs AS ({_word_lists_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC)}),
items AS ({_word_lists_sql("benchmark", "item_id::VARCHAR", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC)}),
patterns AS (SELECT id AS item_id, run FROM ({_words("items", 10)}) WHERE len(run) = least(n, 10)),
runs AS (
    SELECT id, place, run[:width] AS run
    FROM ({_words("docs", 10)}), (SELECT DISTINCT len(run) AS width FROM patterns)),
hits AS (
    SELECT id, item_id, unnest(range(place, place + len(run))) AS place
    FROM runs JOIN patterns USING (run)),
totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (id)
"""

NEAR_DEDUP_SQL = f"""
WITH RECURSIVE docs AS ({_word_lists_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _NON_SPACE)}),
elements AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, run FROM ({_words("docs", 5)}) WHERE len(run) = least(n, 5))),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM elements a JOIN elements b USING (run)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(id, other) AS (
    SELECT id, id FROM docs UNION SELECT id, b FROM reached JOIN links ON other = a)
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT id, size FROM elements) USING (id) GROUP BY id, size
"""

PASSAGE_DEDUP_SQL = f"""
WITH docs AS ({_word_lists_sql("documents", "doc_id", "coalesce(text, '')", _NON_SPACE)}),
words AS ({_words("docs", 13)}),
repeats AS (SELECT * FROM words WHERE len(run) = 13 QUALIFY id > min(id) OVER (PARTITION BY run)),
removed AS (SELECT id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM words ANTI JOIN removed USING (id, place) GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (id)
"""

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY {_LOWERCASE_TEXT_SQL})
"""
