"""DuckDB reference queries for the plans in `passagemill.plans.vectors`."""

from passagemill.plans.common_sql import (
    cosine,
    dot,
    all_finite,
    nonzero,
    norm,
    quantized,
    filter_valid_vectors,
)

_VALID_VECTORS = filter_valid_vectors("chunk_vectors")
_QUANTIZED_EMBEDDING = quantized("embedding")

STORED_ROWS = "SELECT chunk_id, exec_date, chunk, embedding FROM chunk_vectors"

EXCERPTS = """
SELECT chunk_id, exec_date, left(chunk, 10) AS chunk_head,
    [CASE WHEN isfinite(x) THEN x END FOR x IN embedding[:5]] AS embedding_head
FROM chunk_vectors QUALIFY row_number() OVER (PARTITION BY exec_date ORDER BY chunk_id) <= 20
"""

VECTOR_STATUSES = f"""
SELECT chunk_id, exec_date,
    CASE WHEN embedding IS NULL THEN 'null_vector'
         WHEN len(embedding) <> 64 THEN 'wrong_dimension'
         WHEN NOT {all_finite("embedding")} THEN 'not_finite'
         WHEN NOT {nonzero("embedding")} THEN 'zero'
         WHEN NOT {nonzero(_QUANTIZED_EMBEDDING)} THEN 'zero_quantized'
         ELSE 'ok' END AS status,
    len(embedding)::INT AS n_dims,
    CASE WHEN status IN ('zero', 'zero_quantized', 'ok')
         THEN sqrt(list_sum([x::DOUBLE * x FOR x IN embedding])) END AS norm
FROM chunk_vectors
"""

VECTOR_HEADS = f"SELECT chunk_id, embedding[:5] AS head FROM {_VALID_VECTORS}"

QUANTIZED_VECTORS = f"""
SELECT chunk_id, {_QUANTIZED_EMBEDDING} AS em, {quantized("embedding", "floor")} AS em_nearest FROM {_VALID_VECTORS}
"""

_VALID_VECTORS_CTE = f"WITH v AS MATERIALIZED (SELECT *, {_QUANTIZED_EMBEDDING} AS em FROM {_VALID_VECTORS})"

VECTOR_NORMS = (
    f"{_VALID_VECTORS_CTE} SELECT chunk_id, {norm('embedding')} AS norm FROM v"
)

DOTS_WITH_QUANTIZED = (
    f"{_VALID_VECTORS_CTE} SELECT chunk_id, {dot('embedding', 'em')} AS dot FROM v"
)

COSINES_TO_QUANTIZED = f"""{_VALID_VECTORS_CTE}
SELECT chunk_id, CASE WHEN {nonzero("em")} THEN {cosine("embedding", "em")} END AS cosine FROM v
"""

QUANTIZATION_ERRORS = f"""
WITH components AS (SELECT exec_date, unnest(embedding)::DOUBLE AS x FROM {_VALID_VECTORS}),
cut AS (
    SELECT *, 'default' AS mode, trunc(x * 100000 + 0.5) / 100000 AS q FROM components
    UNION ALL SELECT *, 'nearest', floor(x * 100000 + 0.5) / 100000 FROM components)
SELECT exec_date, mode, count(*) AS n_components, count(*) FILTER (q = 0 AND x <> 0) AS n_zeroed,
    avg(q - x) AS mean_error, max(abs(q - x)) AS max_abs_error
FROM cut GROUP BY ALL
"""

LAST_POSITION_PER_VECTOR = f"""
SELECT max(chunk_id) AS chunk_id, embedding, count(*) AS n_rows
FROM chunk_vectors WHERE {all_finite("embedding")} GROUP BY embedding
"""

SNAPSHOT_DIFFERENCES = """
WITH days AS (
    SELECT exec_date, lag(exec_date) OVER (ORDER BY exec_date) AS prev_date, count(*) AS n_rows
    FROM chunk_vectors GROUP BY exec_date
), texts AS (SELECT list(DISTINCT exec_date) AS seen FROM chunk_vectors GROUP BY chunk),
flags AS (
    SELECT *, list_contains(seen, exec_date) AS now,
        coalesce(list_contains(seen, prev_date), false) AS before
    FROM days, texts)
SELECT exec_date, prev_date, n_rows,
    count(*) FILTER (now AND NOT before) AS n_added,
    count(*) FILTER (before AND NOT now) AS n_removed,
    count(*) FILTER (now AND before) AS n_kept,
    count(*) FILTER (list_min(seen) = exec_date) AS n_first_seen
FROM flags GROUP BY exec_date, prev_date, n_rows
"""

VECTOR_DRIFT = f"""
WITH daily AS MATERIALIZED (
    SELECT * FROM {_VALID_VECTORS}
    QUALIFY row_number() OVER (PARTITION BY chunk, exec_date ORDER BY chunk_id DESC) = 1)
SELECT a.chunk_id, a.exec_date, b.chunk_id AS prev_chunk_id,
    {dot("a.embedding", "b.embedding")} AS dot,
    {norm("a.embedding")} AS norm, {norm("b.embedding")} AS prev_norm,
    {cosine("a.embedding", "b.embedding")} AS cosine
FROM daily a ASOF JOIN daily b ON a.chunk = b.chunk AND a.exec_date > b.exec_date
"""
