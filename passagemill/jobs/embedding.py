"""Jobs that chunk and embed a corpus."""

import logging
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from passagemill.functions.aggregates import total
from passagemill.functions.sampling import is_sampled
from passagemill.functions.vectors import truncate_vector
from passagemill.models.embedding import Embedder, HashingEmbedder
from passagemill.operators.changes import versions_by_run
from passagemill.operators.chunking import (
    TOPIC,
    WHOLE_CORPUS,
    Chunking,
    chunk_answers,
    select_text,
)
from passagemill.operators.inference import embed_chunks, embed_new_chunks
from passagemill.operators.partitioning import ensure_parallelism
from passagemill.session import run_concurrently
from passagemill.sources.snapshots import SnapshotStore
from passagemill.sources.storage import materialize, temporary_tables

log = logging.getLogger(__name__)

CORPUS_COLUMNS = ("answer_id", "text")
EMBEDDED_CHUNKS_SCHEMA = (
    "answer_id bigint, chunk_no int, chunk string, embedding array<float>"
)
SNAPSHOT_SCHEMA = f"exec_date date, {EMBEDDED_CHUNKS_SCHEMA}"

# Trial run defaults: the fraction of answers to sample and the number of vector components to keep.
TRIAL_FRACTION = 0.000001
TRIAL_COMPONENTS = 5


@dataclass(frozen=True)
class Recipe:
    """The embedding model and chunking settings for a corpus."""

    model: Embedder = field(default_factory=HashingEmbedder)
    chunking: Chunking = TOPIC

    def select(self, corpus: DataFrame) -> DataFrame:
        """Filter a freshly read corpus and ensure enough partitions for inference."""
        return ensure_parallelism(corpus.filter(self.chunking.keeps(F.col("text"))))

    def embed(self, answers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        """Filter, truncate, chunk and embed a batch or streaming DataFrame without a shuffle."""
        return embed_chunks(chunk_answers(answers, self.chunking, carry), self.model)


@dataclass(frozen=True)
class SnapshotReport:
    n_kept_answers: int
    n_chunks: int


@dataclass(frozen=True)
class TrialReport:
    n_answers: int
    n_sampled: int
    n_chunks: int


def open_snapshots(spark: SparkSession, root: str) -> SnapshotStore:
    """Open the store of dated embedding snapshots under ``root``."""
    return SnapshotStore(spark, root, SNAPSHOT_SCHEMA)


def read_corpus(
    spark: SparkSession, path: str, columns: tuple[str, str] = CORPUS_COLUMNS
) -> DataFrame:
    """Read the unique ID and text ``columns`` from a Parquet corpus."""
    return select_text(spark.read.parquet(path), *columns)


def embed_daily(
    spark: SparkSession,
    exec_date: date,
    input_path: str,
    output_path: str,
    config: Recipe = Recipe(),
    columns: tuple[str, str] = CORPUS_COLUMNS,
) -> SnapshotReport:
    """Embed the Parquet corpus at ``input_path`` into a dated snapshot under ``output_path``."""
    answers = config.select(read_corpus(spark, input_path, columns))
    return write_snapshot(
        answers, open_snapshots(spark, output_path), exec_date, config
    )


def write_snapshot(
    answers: DataFrame,
    snapshots: SnapshotStore,
    exec_date: date,
    config: Recipe = Recipe(),
) -> SnapshotReport:
    """Overwrite the snapshot for ``exec_date``, collecting counts during the write."""
    metrics = Observation()
    embedded = config.embed(answers).observe(
        metrics, F.count_if(F.col("chunk_no") == 0).alias("n")
    )
    n_chunks = snapshots.write(embedded, exec_date)
    report = SnapshotReport(metrics.get["n"], n_chunks)
    log.info("wrote %s: %s", snapshots.path(exec_date), report)
    return report


def embed_incrementally(
    answers: DataFrame,
    root: str,
    prev_date: date,
    exec_date: date,
    config: Recipe = Recipe(),
) -> DataFrame:
    """Write a full snapshot, embedding only texts missing from the ``prev_date`` snapshot.

    Raises if that snapshot used a different model. Returns the new snapshot with an extra
    ``reused`` column.
    """
    if prev_date == exec_date:
        raise ValueError("a snapshot cannot be rebuilt from itself")
    snapshots = open_snapshots(answers.sparkSession, root)
    prev_snapshot = snapshots.read(prev_date)
    with temporary_tables(answers.sparkSession):
        chunks = materialize(chunk_answers(answers, config.chunking))
        snapshots.write(
            embed_new_chunks(chunks, prev_snapshot, config.model), exec_date
        )
    return snapshots.read(exec_date)


def backfill(
    answers: DataFrame,
    updates: DataFrame,
    snapshots: SnapshotStore,
    start_date: date,
    end_date: date,
    config: Recipe = Recipe(),
    dates_per_pass: int = 14,
) -> list[date]:
    """Backfill missing snapshots in an inclusive date range and return their dates.

    Each snapshot matches what its daily run would have written. Within a pass, each answer version
    is embedded once and written to every date on which it was current. A restart loses at most
    the pass in progress.
    """
    all_dates = (
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    )
    missing = sorted(set(all_dates) - set(snapshots.dates()))
    for offset in range(0, len(missing), dates_per_pass):
        dates = missing[offset : offset + dates_per_pass]
        embedded = config.embed(
            versions_by_run(answers, updates, dates), carry=("exec_dates",)
        )
        exploded = embedded.withColumn("exec_date", F.explode("exec_dates")).drop(
            "exec_dates"
        )
        snapshots.write_many(exploded, dates)
        log.info("backfilled %s to %s under %s", dates[0], dates[-1], snapshots.root)
    return missing


def embed_sample(
    answers: DataFrame,
    model: Embedder,
    fraction: float = TRIAL_FRACTION,
    seed: int = 0,
    n_components: int = TRIAL_COMPONENTS,
) -> tuple[DataFrame, TrialReport]:
    """Embed the full text of a sample as a trial run, truncating vectors to ``n_components``."""
    sampled_answers = answers.filter(is_sampled(F.col("answer_id"), fraction, seed))
    sample = materialize(sampled_answers.select(*CORPUS_COLUMNS).hint("rebalance"))
    counts = sample.agg(F.count("*"), total(WHOLE_CORPUS.count(F.col("text"))))
    n_answers, (n_sampled, n_chunks) = run_concurrently(
        answers.sparkSession, answers.count, counts.first
    )
    report = TrialReport(n_answers, n_sampled, n_chunks)
    log.info("trial run: %s", report)
    embedded = Recipe(model, WHOLE_CORPUS).embed(ensure_parallelism(sample))
    return (
        embedded.withColumn(
            "embedding", truncate_vector(F.col("embedding"), n_components)
        ),
        report,
    )
