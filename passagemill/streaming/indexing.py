"""Streaming index ingestion and load monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from passagemill.index.loading import upsert
from passagemill.index.store import IndexSpec, VectorIndex
from passagemill.operators.load_logs import ATTEMPT_KEY, activity_by_window
from passagemill.sources.parts import KeyedTable
from passagemill.streaming.repeats import deduplicate_stream
from passagemill.streaming.runner import StreamRunner


def build_latest_vector_spec(dim: int, model: str = IndexSpec.model) -> IndexSpec:
    """Return a spec for an index that keeps the latest snapshot's vector for each chunk text."""
    return IndexSpec(dim, model, key=("chunk",), version=("exec_date", "chunk_id"))


def load_index(
    chunks: DataFrame, path: str, spec: IndexSpec, runner: StreamRunner
) -> StreamingQuery:
    """Upsert a stream of embedded chunks into an index, and quarantine the invalid rows.

    If the index does not exist, it is created from the first micro-batch and trains new cells as
    it grows. That batch is read more than once, so the source should be persisted vectors, such as
    the output of `embed_answer_stream`.
    """

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        upsert(VectorIndex.open_or_create(path, spec, batch_df), batch_df, batch_label)

    return runner.for_each_batch(chunks, upsert_batch)


class LoadMonitor:
    """Persisted counts of load attempts per time window.

    No watermark is set, because arbitrarily late attempts must still be counted. State therefore
    grows by one key per attempt, so use the RocksDB state store for long-running streams.
    """

    def __init__(self, spark: SparkSession, root: str):
        count_fields = "n_attempts bigint, n_retries bigint, n_abandoned bigint, rows_indexed bigint"
        schema = f"window_start timestamp_ntz, {count_fields}"
        self._table = KeyedTable(spark, root, schema, key=["window_start"])

    def follow(self, attempts: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Upsert only the windows updated by each micro-batch."""
        window_counts = activity_by_window(deduplicate_stream(attempts, ATTEMPT_KEY))
        return runner.for_each_batch(window_counts, self._store, mode="update")

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, window_counts: DataFrame, _batch_label: str) -> None:
        # The rows are totals, so the upsert is idempotent. Do not skip a replayed batch:
        # Spark commits its state only when the rows are consumed.
        self._table.upsert(window_counts)
