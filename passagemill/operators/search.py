"""Batch top-k cosine similarity search for tables of questions."""

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from passagemill.functions.matrices import split_by, to_matrix, factorize
from passagemill.functions.prompts import PASSAGE_TEMPLATE, fill
from passagemill.functions.scoring import top_k_pairs
from passagemill.functions.vectors import fingerprint, is_usable
from passagemill.operators.blocks import block_join
from passagemill.operators.joins import prefilter_by_keys, salted_join
from passagemill.operators.ranking import latest_per_key, top_per_group
from passagemill.settings import BROADCAST_LIMIT
from passagemill.sources.storage import materialize, materialize_with_metrics

# A search returns ten hits by default; the index selects them from twice as many candidates.
TOP_K = 10
CANDIDATES_PER_HIT = 2

VECTOR_KEY = ("vector_key",)

_MAX_CHUNK_BYTES = 2048


def filter_valid_vectors(df: DataFrame, dim: int) -> DataFrame:
    """Keep rows whose ``embedding`` is a non-zero vector with ``dim`` finite components."""
    return df.filter(_has_valid_embedding(dim))


def get_requested_k() -> Column:
    """Return a search request's ``k``: its ``topn`` column, or `TOP_K` if that is null."""
    return F.coalesce("topn", F.lit(TOP_K))


def exact_search(
    questions: DataFrame,
    chunks: DataFrame,
    dim: int,
    *,
    question_key: Sequence[str] = ("question_id",),
    chunk_key: Sequence[str] = ("chunk_id",),
    k: int | Column = TOP_K,
    largest_k: int | None = None,
    carry: Sequence[str] = (),
    within: str | None = None,
    distinct_on: str | None = None,
) -> DataFrame:
    """Return the top ``k`` chunks per question by cosine similarity, ignoring invalid vectors.

    Both inputs need an ``embedding`` and a unique key. The result contains both keys, a 1-based
    ``hit_rank`` and ``score``, the cosine similarity to nine decimal places. Ties are broken by
    descending ``chunk_key``.

    Args:
        k: A constant, or a column expression over ``questions``.
        largest_k: The maximum value of that expression, used to prune hits before the shuffle.
        carry: Additional columns of ``chunks`` to return. With many questions and wide columns,
            calling `lookup_chunks` afterwards shuffles less data.
        within: A column of ``chunks`` to group by; each question gets ``k`` hits per group.
        distinct_on: A column of ``chunks`` to deduplicate on; only the highest-scoring chunk for
            each value is ranked.
    """
    return nearest(
        filter_valid_vectors(questions, dim),
        filter_valid_vectors(chunks, dim),
        dim,
        question_key=question_key,
        chunk_key=chunk_key,
        k=k,
        largest_k=largest_k,
        carry=carry,
        within=within,
        distinct_on=distinct_on,
    )


def nearest(
    questions: DataFrame,
    chunks: DataFrame,
    dim: int,
    *,
    question_key: Sequence[str] = ("question_id",),
    chunk_key: Sequence[str] = ("chunk_id",),
    k: int | Column = TOP_K,
    largest_k: int | None = None,
    carry: Sequence[str] = (),
    within: str | None = None,
    distinct_on: str | None = None,
    on: str | None = None,
) -> DataFrame:
    """Like `exact_search`, but assume valid vectors and optionally search only certain cells.

    Each block of chunks computes a local top ``k`` per question, and only those hits are shuffled.

    Args:
        on: A column of ``chunks``, such as ``cell_id``, that is an array in ``questions``. Each
            question is compared only with the chunks whose value is in its array.
    """
    limit = F.col("_k") if isinstance(k, Column) else k
    query_cols = [*question_key, "_k"] if isinstance(k, Column) else list(question_key)
    chunk_cols = _deduplicate_columns(*chunk_key, within, distinct_on, *carry)
    queries = questions.withColumn("_k", F.lit(k)).filter("_k > 0")
    queries = queries.select(*_deduplicate_columns(*query_cols, on), "embedding")
    corpus = chunks.select(*_deduplicate_columns(*chunk_cols, on), "embedding")
    fixed_k = None if isinstance(k, Column) else k

    def search_block(query_block: pa.Table, chunk_block: pa.Table) -> pa.Table:
        query_vectors = to_matrix(query_block["embedding"])
        k_values = (
            np.full(len(query_vectors), fixed_k)
            if fixed_k
            else query_block["_k"].to_numpy()
        )
        sorted_chunks = chunk_block.sort_by(
            [(name, "descending") for name in chunk_key]
        )
        results = []
        for group in split_by(sorted_chunks, within).values():
            labels = factorize(group[distinct_on]) if distinct_on else None
            chunk_vectors = to_matrix(group["embedding"])
            pairs = top_k_pairs(query_vectors, chunk_vectors, k_values, labels)
            columns = query_block.select(query_cols).take(pairs.question).columns
            columns += group.select(chunk_cols).take(pairs.row).columns
            results.append(
                pa.table([*columns, pairs.score], [*query_cols, *chunk_cols, "score"])
            )
        return pa.concat_tables(results)

    fields = [queries.schema[name] for name in query_cols] + [
        corpus.schema[name] for name in chunk_cols
    ]
    schema = StructType([*fields, StructField("score", DoubleType())]).toNullable()
    hits = block_join(queries, corpus, search_block, schema, row_bytes=8 * dim, on=on)

    group_cols = _deduplicate_columns(*question_key, within)
    sort_cols = ["score", *chunk_key]
    if distinct_on:
        hits = latest_per_key(hits, [*group_cols, distinct_on], sort_cols)
    ranked = top_per_group(
        hits, group_cols, list(map(F.desc, sort_cols)), limit, "hit_rank", largest_k
    )
    return ranked.select(*question_key, "hit_rank", *chunk_cols, "score")


def search_distinct_vectors(
    questions: DataFrame,
    question_key: Sequence[str],
    search_fn: Callable[[DataFrame], DataFrame],
    along_with: Sequence[str] = (),
) -> DataFrame:
    """Search once per distinct combination of ``embedding`` and the ``along_with`` columns.

    ``search_fn`` receives one row per combination, keyed by `VECTOR_KEY`. Its results are joined
    back to the questions on that key and replace ``embedding``, so duplicate questions add no
    search cost. ``questions`` is evaluated exactly once.
    """
    (key,) = VECTOR_KEY
    # Hashing skips nulls, so include the length to tell a vector with nulls from a shorter one.
    hash_input = F.struct(F.array_size("embedding"), "embedding", *along_with)
    keyed, n_questions = materialize_with_metrics(
        questions.withColumn(key, fingerprint(hash_input))
    )
    distinct = keyed.select(key, "embedding", *along_with).dropDuplicates([key])
    queries = keyed.drop("embedding")
    return salted_join(
        queries, search_fn(distinct), key, question_key, max_key_rows=n_questions
    ).drop(key)


def lookup_chunks(
    hits: DataFrame,
    chunks: DataFrame,
    chunk_key: Sequence[str] = ("chunk_id",),
    n_chunks: int | None = None,
) -> DataFrame:
    """Add each hit's ``chunk`` text. Pass ``n_chunks``, if known, to avoid counting ``chunks``.

    Spark cannot tell that a search returns few rows, and would shuffle all the text of a large
    store for the join. A large store is therefore prefiltered to the cells and keys in ``hits``.
    """
    if "chunk" in hits.columns:
        return hits
    if (n_chunks or chunks.count()) > BROADCAST_LIMIT.rows(
        hits.sparkSession, _MAX_CHUNK_BYTES
    ):
        hits = materialize(hits)
        if "cell_id" in hits.columns:
            cell_ids = hits.agg(F.collect_set("cell_id")).first()[0]
            chunks = chunks.filter(F.col("cell_id").isin(cell_ids))
        chunks = prefilter_by_keys(chunks, hits, chunk_key)
    texts = chunks.select(*chunk_key, "chunk")
    return hits.join(texts, list(chunk_key)).select(*hits.columns, "chunk")


def with_copy_counts(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``n_copies``, the number of rows in ``chunks`` with the same text as each hit."""
    hits = materialize(hits)
    candidates = prefilter_by_keys(chunks, hits, ["chunk"])
    counts = candidates.groupBy("chunk").agg(F.count("*").alias("n_copies"))
    return hits.join(counts, "chunk").select(*hits.columns, "n_copies")


def hit_id(chunk_key: Sequence[str]) -> Column:
    """Build the ``hit_id`` column from the chunk key, as a struct if the key is composite.

    The ``chunk`` text is omitted unless it is the only key column.
    """
    id_cols = [name for name in chunk_key if name != "chunk"] or ["chunk"]
    return (F.struct(*id_cols) if len(id_cols) > 1 else F.col(id_cols[0])).alias(
        "hit_id"
    )


def attach_hits(
    questions: DataFrame,
    hits: DataFrame,
    question_key: Sequence[str],
    chunk_key: Sequence[str] = ("chunk_id",),
) -> DataFrame:
    """Aggregate each question's hits in rank order and left join them to ``questions``.

    Adds ``n_hits`` and ``hit_ids``. If the hits include ``chunk``, also adds ``passages``, their
    text formatted as prompt context. These columns are never null, even for questions without hits.
    """
    text_cols = ["chunk"] if "chunk" in hits.columns else []
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("hit_rank", hit_id(chunk_key), *text_cols))
    )
    hits_by_question = hits.groupBy(*question_key).agg(sorted_hits.alias("_hits"))
    joined = questions.join(hits_by_question, list(question_key), "left")
    ranked_hits = F.coalesce("_hits", F.array())
    new_cols = {"n_hits": F.size(ranked_hits), "hit_ids": ranked_hits["hit_id"]}
    if text_cols:
        passages = F.transform(
            ranked_hits, lambda hit: fill(PASSAGE_TEMPLATE, chunk=hit["chunk"])
        )
        new_cols["passages"] = F.array_join(passages, "")
    return joined.withColumns(new_cols).drop("_hits")


@cache
def _has_valid_embedding(dim: int) -> Column:
    return is_usable(F.col("embedding"), dim)


def _deduplicate_columns(*names: str | None) -> list[str]:
    return [name for name in dict.fromkeys(names) if name is not None]
