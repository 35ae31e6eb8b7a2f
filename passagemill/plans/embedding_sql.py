"""DuckDB reference queries for `passagemill.plans.embedding`."""

from passagemill.plans.common_sql import (
    UPDATED_ANSWERS,
    chunk_corpus,
    with_embedding,
    topic_chunks,
)
from passagemill.plans.corpus_sql import SAMPLED_ANSWERS

_COLUMNS = "answer_id, chunk_no, chunk, embedding"

EMBEDDED_TOPIC_CHUNKS = f"SELECT {_COLUMNS} FROM {with_embedding(topic_chunks())}"

DAILY_SNAPSHOT = (
    f"SELECT DATE '2025-03-08' AS exec_date, * FROM ({EMBEDDED_TOPIC_CHUNKS})"
)

EMBEDDED_CORPUS = f"SELECT {_COLUMNS} FROM {with_embedding(chunk_corpus('answers'))}"

EMBEDDED_SAMPLE = f"""
SELECT answer_id, chunk_no, chunk, embedding[:5] AS embedding
FROM {with_embedding(chunk_corpus(f"({SAMPLED_ANSWERS})"))}
"""

EMBEDDED_REQUESTS = f"""
SELECT * FROM {with_embedding("(SELECT DISTINCT request_id, question FROM search_requests)", "question")}
"""

SNAPSHOT_WITH_REUSE = f"""
SELECT {_COLUMNS}, chunk IN (SELECT chunk FROM {topic_chunks()}) AS reused
FROM {with_embedding(topic_chunks(UPDATED_ANSWERS))}
"""

_DAILY_CORPORA = """(
    WITH days AS (SELECT DATE '2025-03-01' + range::INT AS exec_date FROM range(8)),
    versions AS (
        SELECT answer_id, text, is_deleted, changed_at, update_id FROM answer_updates
        UNION ALL SELECT answer_id, text, false, TIMESTAMP '-infinity', 0 FROM answers)
    SELECT exec_date, answer_id, text
    FROM days JOIN versions ON changed_at < exec_date + TIME '05:00'
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY exec_date, answer_id ORDER BY changed_at DESC, update_id DESC))"""

BACKFILLED_SNAPSHOTS = (
    f"SELECT exec_date, {_COLUMNS} FROM {with_embedding(topic_chunks(_DAILY_CORPORA))}"
)
