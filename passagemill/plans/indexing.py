"""Building, loading and maintaining vector indexes."""

import math
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.index import loading, rebuilding
from passagemill.index.store import IndexSpec, VectorIndex
from passagemill.jobs import indexing
from passagemill.jobs.embedding import Recipe
from passagemill.models.embedding import Embedder, HashingEmbedder
from passagemill.operators import load_logs, partitioning
from passagemill.operators.cells import cells_to_arrow, collect_cells
from passagemill.operators.clustering import train_index_cells, refine_cells
from passagemill.plans.embedding import (
    DAY_AFTER_UPDATES,
    FIRST_DAY,
    read_updated_corpus,
)
from passagemill.sources.sinks import (
    DEFAULT_WRITERS,
    Delivery,
    Sink,
    FlakyFolderClient,
    write_to_sink,
    summarize_receipts,
)
from passagemill.sources.snapshots import SnapshotStore
from passagemill.sources.storage import join_path, scratch_path
from passagemill.sources.tables import SCHEMAS, STORED_DIM, read_table

REFINEMENT_STEPS = 5

TEXT_KEYED_SPEC = IndexSpec(STORED_DIM, key=indexing.TEXT_KEY)
UNQUANTIZED_SPEC = IndexSpec(STORED_DIM, quantized=False)


def index_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from the supplied centroids and return each vector's cell and cell size."""
    cells = collect_cells(read_table(spark, data_dir, "start_centroids"), STORED_DIM)
    chunks = read_table(spark, data_dir, "chunk_vectors")
    index, _ = rebuilding.build_index(
        scratch_path(spark, "index"), UNQUANTIZED_SPEC, chunks, cells
    )
    entries = index.entries()
    # Safe to broadcast: one row per cell, and collect_cells has validated the cell count.
    cell_sizes = F.broadcast(
        entries.groupBy("cell_id").agg(F.count("*").alias("cell_rows"))
    )
    cosine = F.col("cell_cosine").alias("cosine")
    return entries.join(cell_sizes, "cell_id").select(
        "chunk_id", "cell_id", cosine, "cell_rows"
    )


def index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the index job for each snapshot, rerun it for the latest, and return the entries."""
    snapshots = _write_snapshots(spark, data_dir)
    index_root = scratch_path(spark, "indexes")
    dates = snapshots.dates()
    for exec_date in dates + dates[-1:]:
        indexing.update_index(
            spark, snapshots.root, index_root, "chunks", STORED_DIM, exec_date
        )
    entries = VectorIndex.open(spark, join_path(index_root, "chunks")).entries()
    return entries.select("chunk_id", "exec_date", "chunk", "em")


def index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each daily snapshot, skipping already indexed texts, and return the index entries."""
    path = scratch_path(spark, "index")
    for exec_date, snapshot in _write_snapshots(spark, data_dir).each():
        index = VectorIndex.open_or_create(path, TEXT_KEYED_SPEC, snapshot)
        loading.append_new(index, snapshot, exec_date.isoformat(), prefer=["chunk_id"])
    return (
        VectorIndex.open(spark, path)
        .entries()
        .select("chunk_id", "exec_date", "chunk", "em")
    )


def index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily snapshot (inserts, updates and deletes) and return the index entries."""
    path = scratch_path(spark, "index")
    for exec_date, snapshot in _write_snapshots(spark, data_dir).each():
        loading.sync_index(path, TEXT_KEYED_SPEC, snapshot.drop("exec_date"), exec_date)
    entries = VectorIndex.open(spark, path).entries()
    return entries.select("chunk", "em", "inserted_date", "changed_date")


def daily_refresh(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Return the index entries after daily runs on the exported and then the updated corpus."""
    entries = build_index_from_two_runs(spark, data_dir, recipe).entries()
    return entries.select("answer_id", "chunk_no", "exec_date", "chunk", "em")


def index_recluster(
    spark: SparkSession, data_dir: str, n_cells: int | None = None
) -> DataFrame:
    """Recluster an index whose cells were fixed on day one and return each entry with its cell.

    ``n_cells`` defaults to the square root of the entry count, rounded up.
    """
    snapshots = list(_write_snapshots(spark, data_dir).each())
    _, first_snapshot = snapshots[0]
    fixed_cells = replace(
        train_index_cells(first_snapshot, STORED_DIM), capacity=math.inf
    )
    path = scratch_path(spark, "index")
    index = VectorIndex.open_or_create(
        path, IndexSpec(STORED_DIM), first_snapshot, fixed_cells
    )
    reports = [
        loading.append_new(index, df, exec_date.isoformat())
        for exec_date, df in snapshots
    ]

    n_entries = sum(report.n_added for report in reports)
    rebuilding.recluster(index, n_cells=n_cells or math.ceil(math.sqrt(n_entries)))
    # Training has already checked the centroid count against the broadcast limit.
    centroids = F.broadcast(spark.createDataFrame(cells_to_arrow(index.cells)))
    assignments = index.entries().join(centroids, "cell_id")
    return assignments.select(
        "chunk_id", "exec_date", "chunk", "em", "cell_id", "centroid"
    )


def index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the duplicates left by daily appends and return one index entry per group."""
    chunks = read_table(spark, data_dir, "chunk_vectors")
    entries = rebuilding.compact(
        chunks, scratch_path(spark, "index"), UNQUANTIZED_SPEC
    ).entries()
    return entries.select(
        "chunk_id", "chunk", "embedding", "n_copies", "first_date", "last_date"
    )


def model_migration(
    spark: SparkSession, data_dir: str, model: Embedder = HashingEmbedder()
) -> DataFrame:
    """Re-embed every stored text with ``model`` into a new index and return its entries."""
    chunks = read_table(spark, data_dir, "chunk_vectors")
    index, _ = rebuilding.migrate(chunks, scratch_path(spark, "index"), model)
    return index.entries().select("chunk_id", "chunk", "em")


def train_index_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train index cells on the stored vectors, capped at the number of initial centroids."""
    initial_centroids = read_table(spark, data_dir, "start_centroids")
    clustering, _ = indexing.train_and_store_cells(
        read_table(spark, data_dir, "chunk_vectors"),
        scratch_path(spark, "cells"),
        STORED_DIM,
        initial_centroids.count(),
        collect_cells(initial_centroids, STORED_DIM),
    )
    cell_no = F.col("cell_id").cast("int").alias("cell_no")
    return clustering.report(spark).select(
        cell_no, "centroid", "n_chunks", "mean_cosine"
    )


def refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the supplied centroids with five spherical k-means steps over all stored vectors."""
    cells = collect_cells(read_table(spark, data_dir, "start_centroids"), STORED_DIM)
    chunks = read_table(spark, data_dir, "chunk_vectors")
    return refine_cells(chunks, STORED_DIM, cells, REFINEMENT_STEPS).report(spark)


def rebalance(
    spark: SparkSession, data_dir: str, n_writers: int = DEFAULT_WRITERS
) -> DataFrame:
    """Repartition the stored rows evenly across the loader's writers."""
    return partitioning.rebalance(
        read_table(spark, data_dir, "chunk_vectors"), n_writers
    )


def batched_sink(
    spark: SparkSession,
    data_dir: str,
    sink: Sink | None = None,
    delivery: Delivery = Delivery(pause_seconds=0),
) -> DataFrame:
    """Write the stored rows to a sink (a flaky stub by default) and return one receipt per row."""
    sink = sink or partial(FlakyFolderClient, scratch_path(spark, "sink"))
    chunks = read_table(spark, data_dir, "chunk_vectors")
    receipts_path = scratch_path(spark, "receipts")
    return write_to_sink(chunks, sink, receipts_path, delivery=delivery).drop(
        "error_text"
    )


def delivery_report(
    spark: SparkSession,
    data_dir: str,
    sink: Sink | None = None,
    delivery: Delivery = Delivery(pause_seconds=0),
) -> DataFrame:
    """Write each snapshot to a sink and report stored, retried and abandoned counts per writer.

    The receipt totals are joined with each snapshot's row count and null vector count.
    """
    reports = []
    for exec_date, snapshot in _write_snapshots(spark, data_dir).each():
        target_sink = sink or partial(FlakyFolderClient, scratch_path(spark, "sink"))
        receipts = write_to_sink(
            snapshot, target_sink, scratch_path(spark, "receipts"), delivery=delivery
        )
        summary = summarize_receipts(receipts, delivery.writers)
        reports.append(summary.withColumn("exec_date", F.lit(exec_date)))
    by_writer = reduce(DataFrame.union, reports)

    by_date = read_table(spark, data_dir, "chunk_vectors").groupBy("exec_date")
    n_missing = F.count_if(F.col("embedding").isNull())
    counts = by_date.agg(
        F.count("*").alias("snapshot_rows"), n_missing.alias("snapshot_failed")
    )
    leading_cols = ["exec_date", "writer_no", "snapshot_rows", "snapshot_failed"]
    return by_writer.join(counts, "exec_date").select(
        *leading_cols, *by_writer.drop(*leading_cols).columns
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indexed, abandoned and pending rows for each past load and writer."""
    return load_logs.report_by_writer(read_table(spark, data_dir, "bulk_attempts"))


def failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches from past loads that need to be retried."""
    return load_logs.unfinished_batches(read_table(spark, data_dir, "bulk_attempts"))


def build_index_from_two_runs(
    spark: SparkSession, data_dir: str, recipe: Recipe
) -> VectorIndex:
    """Build an index by running the daily refresh on the exported and then the updated corpus."""
    snapshot_root = scratch_path(spark, "snapshots")
    index_path = scratch_path(spark, "index")
    exported = recipe.select(read_table(spark, data_dir, "answers"))
    indexing.refresh(exported, FIRST_DAY, snapshot_root, index_path, recipe)
    topic_answers = read_updated_corpus(spark, data_dir).filter(
        recipe.chunking.keeps(F.col("text"))
    )
    updated = partitioning.repartition_for_inference(topic_answers)
    indexing.refresh(updated, DAY_AFTER_UPDATES, snapshot_root, index_path, recipe)
    return VectorIndex.open(spark, index_path)


def _write_snapshots(spark: SparkSession, data_dir: str) -> SnapshotStore:
    """Partition the stored vectors by date in one pass, so each load scans only its own date.

    An empty table produces one empty snapshot, which is enough to create an index.
    """
    snapshots = SnapshotStore(
        spark, scratch_path(spark, "snapshots"), SCHEMAS["chunk_vectors"]
    )
    chunks = read_table(spark, data_dir, "chunk_vectors")
    if not snapshots.write_many(chunks):
        snapshots.write(chunks, FIRST_DAY)
    return snapshots
