"""DuckDB reference queries for the plans in `passagemill.plans.indexing`."""

from passagemill.plans.common_sql import (
    INDEXABLE_ROWS,
    UPDATED_ANSWERS,
    cosine,
    with_embedding,
    nonzero,
    quantized,
    topic_chunks,
    filter_valid_vectors,
)

CELL_MEMBERSHIP = f"""
WITH v AS MATERIALIZED {filter_valid_vectors("chunk_vectors")},
c AS MATERIALIZED {filter_valid_vectors("start_centroids", "centroid")},
placed AS (
    SELECT chunk_id, cell_id, {cosine("embedding", "centroid")} AS cosine FROM v, c
    QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY round(cosine, 9) DESC, cell_id) = 1)
SELECT *, count(*) OVER (PARTITION BY cell_id) AS cell_rows FROM placed
"""

ALL_VALID_ENTRIES = f"SELECT chunk_id, exec_date, chunk, em FROM {INDEXABLE_ROWS}"

FIRST_ENTRY_PER_TEXT = f"""{ALL_VALID_ENTRIES}
QUALIFY row_number() OVER (PARTITION BY chunk ORDER BY exec_date, chunk_id DESC) = 1
"""

MIRRORED_ENTRIES = f"""
WITH daily AS (
    SELECT *, dense_rank() OVER (ORDER BY exec_date) AS merge_no FROM {INDEXABLE_ROWS}
    QUALIFY row_number() OVER (PARTITION BY chunk, exec_date ORDER BY chunk_id DESC) = 1
), steps AS (
    SELECT *, lag(merge_no) OVER w IS DISTINCT FROM merge_no - 1 AS inserted,
        lag(em) OVER w IS DISTINCT FROM em AS differs
    FROM daily WINDOW w AS (PARTITION BY chunk ORDER BY exec_date))
SELECT chunk, arg_max(em, exec_date) AS em,
    max(exec_date) FILTER (inserted) AS inserted_date,
    max(exec_date) FILTER (inserted OR differs) AS changed_date
FROM steps GROUP BY chunk HAVING max(merge_no) = (SELECT max(merge_no) FROM daily)
"""

_CHUNKS_OF_BOTH_RUNS = f"""(
    SELECT answer_id, chunk_no, min(exec_date) AS exec_date, chunk FROM (
        SELECT answer_id, chunk_no, chunk, DATE '2025-03-01' AS exec_date FROM {topic_chunks()}
        UNION ALL
        SELECT answer_id, chunk_no, chunk, DATE '2025-03-09' FROM {topic_chunks(UPDATED_ANSWERS)})
    GROUP BY ALL)"""

ENTRIES_AFTER_TWO_RUNS = f"""
SELECT answer_id, chunk_no, exec_date, chunk, {quantized("embedding")} AS em
FROM {with_embedding(_CHUNKS_OF_BOTH_RUNS)} WHERE {nonzero("embedding")}
"""

MIGRATED_ENTRIES = f"""
SELECT chunk_id, chunk, {quantized("embedding")} AS em
FROM {with_embedding("(SELECT max(chunk_id) AS chunk_id, chunk FROM chunk_vectors GROUP BY chunk)")}
WHERE {nonzero("embedding")}
"""

COMPACTED_ENTRIES = f"""
SELECT max(chunk_id) AS chunk_id, chunk, embedding, count(*) AS n_copies,
    min(exec_date) AS first_date, max(exec_date) AS last_date
FROM {filter_valid_vectors("chunk_vectors")} GROUP BY chunk, embedding
"""

_BATCHES = """(
    SELECT * REPLACE (max(n_rows) OVER batch AS n_rows), count(*) OVER batch AS n_attempts,
        count(*) FILTER (n_failed = 0 AND error_text IS NULL) OVER batch > 0 AS succeeded
    FROM (SELECT DISTINCT * FROM bulk_attempts)
    WINDOW batch AS (PARTITION BY load_id, writer_no, batch_no)
    QUALIFY attempt_no = max(attempt_no) OVER batch)"""

ROWS_PER_WRITER = f"""
SELECT load_id, writer_no, count(*) AS n_batches, sum(n_attempts)::BIGINT AS n_attempts,
    sum(if(succeeded, n_rows, 0))::BIGINT AS rows_indexed,
    sum(if(NOT succeeded AND attempt_no >= 3, n_rows, 0))::BIGINT AS rows_abandoned,
    sum(if(NOT succeeded AND attempt_no < 3, n_rows, 0))::BIGINT AS rows_open
FROM {_BATCHES} GROUP BY ALL
"""

UNFINISHED_BATCHES = f"""
SELECT load_id, writer_no, batch_no, n_rows, attempt_no AS last_attempt_no, sent_at, n_failed,
    error_text, attempt_no >= 3 AS is_abandoned
FROM {_BATCHES} WHERE NOT succeeded
"""
