"""DuckDB reference queries for `passagemill.plans.corpus`."""

from passagemill.plans.common_sql import (
    TOPIC_FILTER,
    UPDATED_ANSWERS,
    chunk_corpus,
    topic_chunks,
)

ALL_ANSWERS = "SELECT answer_id, thread_id, text, votes FROM answers"

ANSWER_TEXTS = "SELECT answer_id, text FROM answers"

MERGED_ANSWERS = f"SELECT * FROM {UPDATED_ANSWERS}"

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^";\r\n]*)'

PARSED_RECORDS = f"""
WITH split AS (
    SELECT *, regexp_extract(raw_record, '^{";".join([_FIELD_PATTERN] * 4)}$', ['a', 'b', 'c', 'd']) AS s
    FROM answer_records
), fields AS (
    SELECT *, [CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE nullif(x, '') END
               FOR x IN [s.a, s.b, s.c, s.d]] AS f
    FROM split
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END
               FOR x IN f] AS n
    FROM fields
)
SELECT record_id,
    CASE WHEN raw_record = 'answer_id;thread_id;text;votes' THEN 'header'
         WHEN n[1] IS NOT NULL
             AND (n[2] IS NOT NULL OR coalesce(f[2], '') = '')
             AND (n[4] IS NOT NULL OR coalesce(f[4], '') = '') THEN 'ok'
         ELSE 'malformed' END AS status,
    CASE WHEN status = 'ok' THEN n[1] END AS answer_id,
    CASE WHEN status = 'ok' THEN n[2] END AS thread_id,
    CASE WHEN status = 'ok' THEN f[3] END AS text,
    CASE WHEN status = 'ok' THEN n[4] END AS votes
FROM typed
"""

KEYWORD_MATCHES = """
SELECT set_id, answer_id, thread_id, text FROM keyword_sets, answers
WHERE text IS NOT NULL AND len([word FOR word IN keywords IF NOT contains(text, word)]) = 0
"""

SAMPLED_ANSWERS = """
SELECT * FROM answers WHERE ('0x' || left(md5('42:' || answer_id), 12))::BIGINT < 0.05 * 16 ** 12
"""

TEXT_LENGTHS = "SELECT answer_id, length(text)::INT AS answer_len_in_char FROM answers"

ANSWERS_BY_LENGTH_DESC = """
SELECT *, length(text)::INT AS answer_len_in_char FROM answers
ORDER BY answer_len_in_char DESC NULLS LAST, answer_id
"""

TEXTS_SPLIT_AT_CAP = """
SELECT answer_id, left(text, 5120) AS kept_text, substr(text, 5121) AS cut_text FROM answers
"""

CHUNK_LISTS = """
SELECT answer_id, [substr(text, i + 1, 512) FOR i IN range(0, length(text), 512)] AS chunks
FROM answers
"""

ALL_CHUNKS = f"SELECT answer_id, chunk_no, chunk FROM {chunk_corpus('answers')}"

CHUNKS_NUMBERED_BY_LENGTH = f"""
SELECT answer_id, chunk_no,
    row_number() OVER (ORDER BY answer_len_in_char DESC, answer_id, chunk_no) - 1 AS chunk_pos,
    answer_len_in_char, chunk
FROM {chunk_corpus("(SELECT *, length(text)::INT AS answer_len_in_char FROM answers)")}
"""

TOPIC_CHUNKS_NUMBERED = f"""
SELECT answer_id, chunk_no, row_number() OVER (ORDER BY answer_id, chunk_no) - 1 AS chunk_pos, chunk
FROM {topic_chunks()}
"""

STAGE_COUNTS = f"""
SELECT count(*) AS n_answers,
    count(*) FILTER (text <> '') AS n_with_text,
    count(*) FILTER ({TOPIC_FILTER}) AS n_kept,
    count(*) FILTER ({TOPIC_FILTER} AND length(text) > 5120) AS n_truncated,
    coalesce(sum(length(substr(text, 5121))) FILTER ({TOPIC_FILTER}), 0)::BIGINT AS chars_cut,
    (SELECT count(*) FROM {chunk_corpus("answers")}) AS all_chunks,
    (SELECT count(*) FROM {topic_chunks()}) AS kept_chunks
FROM answers
"""

CHUNKS_PER_THREAD = f"""
SELECT thread_id,
    count(*) FILTER (kind = 'answer') AS n_answers,
    count(*) FILTER (kind = 'chunk') AS all_chunks,
    count(chunk) AS kept_chunks,
    count(DISTINCT chunk) AS distinct_kept_chunks
FROM (
    SELECT thread_id, 'answer' AS kind, NULL AS chunk FROM answers
    UNION ALL SELECT thread_id, 'chunk', NULL FROM {chunk_corpus("answers")}
    UNION ALL SELECT thread_id, 'kept', chunk FROM {topic_chunks()})
GROUP BY thread_id
"""

LENGTH_QUANTILES = f"""
WITH lengths AS (
    SELECT 'all' AS scope, length(text) AS n FROM answers WHERE text IS NOT NULL
    UNION ALL SELECT 'kept', length(text) FROM answers WHERE {TOPIC_FILTER}
), sorted AS (SELECT scope, list(n ORDER BY n) AS ns FROM lengths GROUP BY scope)
SELECT scope, per_mille, len(ns) AS n_texts,
    ns[(per_mille * len(ns) + 999) // 1000]::INT AS length_chars
FROM sorted, unnest([250, 500, 750, 900, 990, 999]) AS wanted(per_mille)
"""
