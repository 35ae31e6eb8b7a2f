"""Evaluate retrieval: approximate search recall and the distribution of scores and hits."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.functions.aggregates import total
from passagemill.functions.matrices import row_slices, to_matrix, normalize_rows
from passagemill.functions.vectors import is_zero, truncate_vector
from passagemill.operators.blocks import block_join
from passagemill.operators.cells import Cells, assign_cells, probe_cells
from passagemill.operators.search import TOP_K, nearest, filter_valid_vectors

_SCORE_SCALE = 1000


def recall_by_probes(
    questions: DataFrame,
    chunks: DataFrame,
    dim: int,
    cells: Cells,
    probe_counts: Sequence[int],
    k: int = TOP_K,
) -> DataFrame:
    """Return ``n_true, n_found, n_scanned, recall`` per ``n_probes``, over all questions.

    A true hit is found if and only if its cell is probed, so one exact search covers all settings.
    """
    queries = filter_valid_vectors(questions, dim)
    candidates = filter_valid_vectors(chunks, dim).select("chunk_id", "embedding")
    unassigned = candidates.withColumn("cell_id", F.lit(None).cast("bigint"))
    assigned = assign_cells(candidates, cells) if len(cells) else unassigned
    probes = probe_cells(queries, cells, max(probe_counts)).select(
        "question_id", F.posexplode("cell_id").alias("probe_no", "cell_id")
    )
    scans = probes.join(
        assigned.groupBy("cell_id").agg(F.count("*").alias("n_rows")), "cell_id"
    )
    hits = nearest(queries, assigned, dim, k=k, carry=["cell_id"])
    hits = hits.groupBy("question_id", "cell_id").agg(F.count("*").alias("n_hits"))

    metrics = [
        F.struct(
            F.lit(n_probes).alias("n_probes"),
            total(F.col("n_hits")).alias("n_true"),
            total(F.col("n_hits"), F.col("probe_no") < n_probes).alias("n_found"),
            total(F.col("n_rows"), F.col("probe_no") < n_probes).alias("n_scanned"),
        )
        for n_probes in probe_counts
    ]
    sums = scans.unionByName(
        hits.join(probes, ["question_id", "cell_id"], "left"), allowMissingColumns=True
    ).agg(F.array(*metrics).alias("settings"))
    return sums.select(F.inline("settings")).withColumn(
        "recall", F.try_divide("n_found", "n_true")
    )


def recall_by_width(
    questions: DataFrame,
    chunks: DataFrame,
    dim: int,
    widths: Sequence[int],
    k: int = TOP_K,
) -> DataFrame:
    """For each question and ``n_dims``, count the exact hits (``n_true``) and those still retrieved
    (``n_found``) with all vectors truncated to that many dimensions. One scan covers all widths.
    """

    def explode_by_width(df: DataFrame, key: str) -> DataFrame:
        n_dims = F.explode(F.lit(sorted({*widths, dim}))).alias("n_dims")
        exploded = filter_valid_vectors(df, dim).select(key, "embedding", n_dims)
        truncated = exploded.withColumn(
            "embedding", truncate_vector(F.col("embedding"), F.col("n_dims"))
        )
        return truncated.filter(~is_zero(F.col("embedding")))

    queries = explode_by_width(questions, "question_id")
    candidates = explode_by_width(chunks, "chunk_id")
    queries = queries.withColumn("n_dims", F.array("n_dims"))
    hits = nearest(queries, candidates, dim, k=k, on="n_dims", within="n_dims")

    def collect_hit_ids(width: int) -> Column:
        return F.collect_list(F.when(F.col("n_dims") == width, F.col("chunk_id")))

    metrics = [
        F.struct(
            F.lit(width).alias("n_dims"),
            F.size(collect_hit_ids(dim)).alias("n_true"),
            F.size(
                F.array_intersect(collect_hit_ids(width), collect_hit_ids(dim))
            ).alias("n_found"),
        )
        for width in widths
    ]
    question_ids = filter_valid_vectors(questions, dim).select("question_id")
    grouped = hits.unionByName(question_ids, allowMissingColumns=True).groupBy(
        "question_id"
    )
    return grouped.agg(F.array(*metrics).alias("all")).select(
        "question_id", F.inline("all")
    )


def score_histogram(questions: DataFrame, chunks: DataFrame, dim: int) -> DataFrame:
    """Return ``n_chunks`` and ``n_at_least`` per question and index score (in thousandths).

    Scores are pre-aggregated within each block, so a block emits at most 1,001 rows per question.
    """

    def count_scores(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_vectors, chunk_vectors = (
            normalize_rows(to_matrix(table["embedding"]))
            for table in (queries, candidates)
        )
        counts = []
        for query_slice in row_slices(len(query_vectors), len(chunk_vectors)):
            for cosines in query_vectors[query_slice] @ chunk_vectors.T:
                scores = np.rint((1 + cosines) * (_SCORE_SCALE / 2)).astype(np.intp)
                counts.append(
                    np.bincount(scores, minlength=_SCORE_SCALE + 1).astype(np.int32)
                )
        counts = np.stack(counts)
        query_indices, score_bins = np.nonzero(counts)
        columns = [
            queries["question_id"].take(query_indices),
            score_bins.astype(np.int32),
            counts[counts > 0],
        ]
        return pa.table(columns, ["question_id", "score_milli", "n_chunks"])

    partial_counts = block_join(
        filter_valid_vectors(questions, dim).select("question_id", "embedding"),
        filter_valid_vectors(chunks, dim).select("chunk_id", "embedding"),
        count_scores,
        StructType.fromDDL("question_id bigint, score_milli int, n_chunks int"),
        row_bytes=8 * dim + 4 * _SCORE_SCALE,
    )
    counts = partial_counts.groupBy("question_id", "score_milli").agg(
        F.sum("n_chunks").alias("n_chunks")
    )
    score_window = Window.partitionBy("question_id").orderBy(F.desc("score_milli"))
    return counts.withColumn("n_at_least", F.sum("n_chunks").over(score_window))


def flag_new_hits(hits: DataFrame) -> DataFrame:
    """Add ``is_new``, true if the question had no hit with this ``chunk`` in the previous snapshot.

    ``hits`` must come from a search with ``within="exec_date"``, so each question has hits on all
    dates.
    """
    date_window = Window.partitionBy("question_id").orderBy("exec_date")
    prev_window = (
        Window.partitionBy("question_id", "chunk")
        .orderBy("_snapshot")
        .rangeBetween(-1, -1)
    )
    ranked = hits.withColumn("_snapshot", F.dense_rank().over(date_window))
    return ranked.withColumn("is_new", F.count("*").over(prev_window) == 0).drop(
        "_snapshot"
    )
