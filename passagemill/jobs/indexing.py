"""The indexing job, and the daily pipeline that runs it after the embedding job."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.functions.vectors import STATUS_OK, quantize
from passagemill.index.loading import LoadReport, append_new
from passagemill.index.store import DEFAULT_DIM, IndexSpec, VectorIndex, save_cells
from passagemill.jobs.embedding import Recipe, open_snapshots, write_snapshot
from passagemill.operators.cells import Cells
from passagemill.operators.chunking import CHUNK_KEY
from passagemill.operators.clustering import Clustering, train_cells
from passagemill.operators.inference import get_model_name, require_model
from passagemill.operators.vector_checks import validate
from passagemill.sources.endpoint import Endpoint
from passagemill.sources.search_server import BulkClient, create_remote_index
from passagemill.sources.sinks import Delivery, write_to_sink
from passagemill.sources.storage import join_path, write_parquet

log = logging.getLogger(__name__)

# The key includes the text, so edited chunks become new entries and unchanged ones are skipped.
PASSAGE_KEY = (*CHUNK_KEY, "chunk")
TEXT_KEY = ("chunk",)


def update_index(
    spark: SparkSession,
    snapshot_path: str,
    index_root: str,
    index_name: str,
    dim: int = DEFAULT_DIM,
    exec_date: date | None = None,
) -> LoadReport:
    """Load a Parquet snapshot into the named index, creating the index if needed.

    With ``exec_date``, the path is the snapshot root and that date's snapshot must be complete.
    The key is the first available of: ``chunk_id``; answer ID, chunk number and text; or text.
    """
    if exec_date is None:
        snapshot = spark.read.parquet(snapshot_path)
    else:
        snapshot = open_snapshots(spark, snapshot_path).read(exec_date)
    spec = IndexSpec(
        dim, get_model_name(snapshot) or IndexSpec.model, _infer_key_columns(snapshot)
    )
    index = VectorIndex.open_or_create(
        join_path(index_root, index_name), spec, snapshot
    )
    return _load_snapshot(index, snapshot, exec_date)


def refresh(
    answers: DataFrame,
    exec_date: date,
    snapshot_root: str,
    index_path: str,
    config: Recipe = Recipe(),
) -> LoadReport:
    """Run the daily pipeline: embed the corpus into a dated snapshot, then load it into the index.

    Completed stages are skipped, so it is safe to rerun after an interruption.
    """
    spark = answers.sparkSession
    spec = IndexSpec(config.model.dim, config.model.name, PASSAGE_KEY)
    if VectorIndex.exists(spark, index_path):
        # Fail fast on a model mismatch, before the expensive embedding stage.
        VectorIndex.open(spark, index_path, spec)
    snapshots = open_snapshots(spark, snapshot_root)
    if not snapshots.is_complete(exec_date):
        write_snapshot(answers, snapshots, exec_date, config)
    snapshot = snapshots.read(exec_date)
    require_model(snapshot, spec.model)
    index = VectorIndex.open_or_create(index_path, spec, snapshot)
    return _load_snapshot(index, snapshot, exec_date)


def push_to_search_server(
    snapshot: DataFrame,
    endpoint: Endpoint,
    index_name: str,
    report_path: str,
    dim: int = DEFAULT_DIM,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Index a snapshot on an external search server and return a receipt for each row sent.

    Writes the ``receipts`` and the unsent ``rejected`` rows under ``report_path``.
    """
    key = _infer_key_columns(snapshot)
    create_remote_index(endpoint, index_name, dim)
    validated = quarantine_invalid(snapshot, dim, join_path(report_path, "rejected"))
    documents = validated.filter(F.col("status") == STATUS_OK).select(
        *dict.fromkeys([*key, "chunk"]), quantize(F.col("embedding")).alias("em")
    )
    sink = partial(BulkClient, endpoint, index_name, key)
    return write_to_sink(
        documents, sink, join_path(report_path, "receipts"), key, delivery
    )


def quarantine_invalid(df: DataFrame, dim: int, quarantine_path: str) -> DataFrame:
    """Validate embeddings, quarantine invalid rows, and return all rows with their ``status``."""
    validated = validate(df, dim)
    write_parquet(validated.filter(F.col("status") != STATUS_OK), quarantine_path)
    return validated


def train_and_store_cells(
    df: DataFrame, path: str, dim: int, n_cells: int, initial_cells: Cells | None = None
) -> tuple[Clustering, int]:
    """Train and save cells for `load_cells`. Return the clustering and the skipped row count."""
    clustering = train_cells(df, dim, n_cells, initial_cells)
    save_cells(df.sparkSession, path, clustering.cells)
    n_skipped = df.count() - int(clustering.sizes.sum())
    log.info(
        "stored %d cells at %s; skipped %d rows", len(clustering.cells), path, n_skipped
    )
    return clustering, n_skipped


def _infer_key_columns(snapshot: DataFrame) -> tuple[str, ...]:
    candidates = (
        key for key in (IndexSpec.key, PASSAGE_KEY) if set(key) <= set(snapshot.columns)
    )
    return next(candidates, TEXT_KEY)


def _load_snapshot(
    index: VectorIndex, snapshot: DataFrame, exec_date: date | None
) -> LoadReport:
    """Append a snapshot under a label that changes whenever its files are rewritten."""
    n_rows, first_file, last_modified = snapshot.agg(
        F.count("*"),
        F.min("_metadata.file_path"),
        F.unix_millis(F.max("_metadata.file_modification_time")),
    ).first()
    label = (
        f"{exec_date}: {n_rows} rows from {first_file} on, written at {last_modified}"
    )
    tiebreak_cols = ["embedding"] if index.spec.key == TEXT_KEY else []
    return append_new(index, snapshot, label, tiebreak_cols, n_rows)
