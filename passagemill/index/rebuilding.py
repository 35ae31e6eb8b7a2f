"""Build a new index while the existing one remains unchanged and searchable."""

import logging

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.index.store import IndexSpec, VectorIndex
from passagemill.models.embedding import Embedder
from passagemill.operators.cells import Cells
from passagemill.operators.clustering import train_index_cells
from passagemill.operators.inference import embed_chunks
from passagemill.operators.partitioning import repartition_for_inference
from passagemill.operators.search import filter_valid_vectors
from passagemill.session import run_concurrently
from passagemill.sources.storage import materialize, create_empty_df, temporary_tables

log = logging.getLogger(__name__)

_RECLUSTER_MIN_GAIN = 0.002


def build_index(
    path: str, spec: IndexSpec, df: DataFrame, cells: Cells | None = None
) -> tuple[VectorIndex, int]:
    """Build an index if it does not exist. Return the index and the number of skipped rows."""
    index = VectorIndex.build(path, spec, df, cells)
    n_rows, n_stored = run_concurrently(index.spark, df.count, index.entries().count)
    log.info(
        "%s holds %d of %d rows; %d were skipped",
        path,
        n_stored,
        n_rows,
        n_rows - n_stored,
    )
    return index, n_rows - n_stored


def recluster(
    index: VectorIndex, path: str | None = None, n_cells: int | None = None
) -> VectorIndex:
    """Rebuild an index with up to ``n_cells`` cells, trained on all entries to a tight tolerance.

    Write a copy to ``path`` if given; otherwise replace the old entries once the rebuild completes.
    """
    if path is None:
        index.relearn(n_cells, min_gain=_RECLUSTER_MIN_GAIN)
        return index
    df = index.rows()
    cells = train_index_cells(df, index.spec.dim, n_cells, _RECLUSTER_MIN_GAIN)
    return VectorIndex.build(path, index.spec, df, cells)


def merge_duplicates(df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Deduplicate by ``chunk`` and vector, dropping rows with invalid vectors.

    Each output row has its group's highest key, ``n_copies``, ``first_date`` and ``last_date``.
    Previously merged rows contribute their existing ``n_copies`` to the count.
    """
    stats_schema = StructType.fromDDL(
        "exec_date date, n_copies bigint, first_date date"
    )
    with_stats = df.unionByName(
        create_empty_df(df.sparkSession, stats_schema), allowMissingColumns=True
    )
    vector_columns = dict.fromkeys(["embedding", spec.vector_column])
    return _aggregate_with_max_key(
        filter_valid_vectors(with_stats, spec.dim).groupBy("chunk", *vector_columns),
        spec.key,
        F.max("exec_date").alias("exec_date"),
        F.sum(F.coalesce("n_copies", F.lit(1))).alias("n_copies"),
        F.min(F.coalesce("first_date", "exec_date")).alias("first_date"),
        F.max("exec_date").alias("last_date"),
    )


def compact(df: DataFrame, path: str, spec: IndexSpec) -> VectorIndex:
    """Build a compacted index from `VectorIndex.rows`, merging duplicates left by appends."""
    with temporary_tables(df.sparkSession):
        return VectorIndex.build(path, spec, materialize(merge_duplicates(df, spec)))


def migrate(
    chunks: DataFrame, path: str, model: Embedder, key: tuple[str, ...] = IndexSpec.key
) -> tuple[VectorIndex, int]:
    """Re-embed each distinct ``chunk`` text once with a new model and build a new index.

    Each text keeps its highest ``key``. Return the index and the number of texts skipped because
    their new vector cannot be indexed.
    """
    distinct_chunks = _aggregate_with_max_key(chunks.groupBy("chunk"), key)
    with temporary_tables(chunks.sparkSession):
        embedded = materialize(
            embed_chunks(repartition_for_inference(distinct_chunks), model)
        )
        return build_index(path, IndexSpec(model.dim, model.name, key), embedded)


def _aggregate_with_max_key(
    grouped: GroupedData, key: tuple[str, ...], *agg_exprs: Column
) -> DataFrame:
    merged = grouped.agg(F.max(F.struct(*key)).alias("_key"), *agg_exprs)
    return merged.select(
        *(f"_key.{name}" for name in key if name != "chunk"), "*"
    ).drop("_key")
