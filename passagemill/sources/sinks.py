"""Write rows to an external index using a limited number of throttled writers."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.functions.aggregates import total
from passagemill.functions.matrices import rebatch
from passagemill.sources.files import resolve_filesystem
from passagemill.sources.storage import save_and_reload

# Loader defaults: parallel writers, rows per request, attempts per batch, and the throttling
# delay after each full batch.
DEFAULT_WRITERS = 3
BATCH_ROWS = 300
MAX_ATTEMPTS = 3
PAUSE_SECONDS = 1.0

_RECEIPT_SCHEMA = (
    "status string, writer_no int, batch_no int, attempts int, error_text string"
)


class SinkClient(Protocol):
    """A single writer's connection to a sink.

    Batches are resent after a failed attempt or a task retry, so writes must be idempotent.
    Implementations must store rows under a deterministic name or key to avoid duplicates.
    """

    def send(self, batch_no: int, batch: pa.Table) -> Sequence[int]:
        """Write a batch and return the indices of rejected rows. Raise if the request fails."""

    def close(self) -> None: ...


# Factory that creates a client for a given writer number. It is pickled and sent to executors.
Sink = Callable[[int], SinkClient]


@dataclass(frozen=True)
class Delivery:
    """Batching, retry and throttling settings. Scale ``writers`` to the sink's capacity."""

    writers: int = DEFAULT_WRITERS
    batch_rows: int = BATCH_ROWS
    max_attempts: int = MAX_ATTEMPTS
    pause_seconds: float = PAUSE_SECONDS

    def __post_init__(self) -> None:
        if min(self.writers, self.batch_rows, self.max_attempts) < 1:
            raise ValueError("writers, batch_rows and max_attempts must be at least 1")


def write_to_sink(
    df: DataFrame,
    sink: Sink,
    receipts_path: str,
    key_columns: Sequence[str] = ("chunk_id",),
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Write all rows to the sink and return a delivery receipt for each.

    A receipt contains the row's key, its ``status`` (``"stored"`` or ``"failed"``), ``writer_no``,
    ``batch_no``, ``attempts``, and the ``error_text`` if the last attempt raised. Receipts are
    persisted once, partitioned by status, so reading them never resends any rows.
    """
    key_columns = list(key_columns)
    schema = StructType(
        [*df.select(*key_columns).schema, *StructType.fromDDL(_RECEIPT_SCHEMA)]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer_no = TaskContext.get().partitionId()
        with closing(sink(writer_no)) as client:
            for batch_no, batch in enumerate(rebatch(batches, delivery.batch_rows)):
                is_stored, attempts, error = _send(
                    client, batch_no, batch, delivery.max_attempts
                )
                metadata_columns = [
                    np.full(len(batch), n, np.int32)
                    for n in (writer_no, batch_no, attempts)
                ]
                status = pa.array(np.where(is_stored, "stored", "failed"))
                errors = pa.repeat(pa.scalar(error, pa.string()), len(batch))
                columns = [
                    *batch.select(key_columns).columns,
                    status,
                    *metadata_columns,
                    errors,
                ]
                yield from pa.table(columns, schema.names).to_batches()
                if len(batch) == delivery.batch_rows:
                    time.sleep(delivery.pause_seconds)

    observation = Observation()
    # Sort so that a retried task produces identical batches.
    sent_df = (
        df.repartition(delivery.writers)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(write_partition, schema)
    )
    observed_df = sent_df.observe(
        observation, F.sort_array(F.collect_set("writer_no")).alias("writers")
    )
    receipts = save_and_reload(observed_df, receipts_path, partition_by=["status"])
    # Small inputs can leave some writers idle, so renumber the active ones consecutively.
    active_writers = F.lit(observation.get["writers"]).cast("array<int>")
    writer_no = F.array_position(active_writers, F.col("writer_no")).cast("int") - 1
    return receipts.withColumn("writer_no", writer_no)


def summarize_receipts(receipts: DataFrame, n_writers: int) -> DataFrame:
    """Aggregate row, batch and attempt counts per writer for one delivery. Idle writers get zeros.

    Each row is counted once, by its final status. A batch with any failed row counts as abandoned.
    """
    batches = receipts.groupBy("writer_no", "batch_no").agg(
        F.count_if(F.col("status") == "stored").alias("rows_stored"),
        F.count_if(F.col("status") == "failed").alias("rows_failed"),
        F.max("attempts").alias("attempts"),
    )
    writers = receipts.sparkSession.range(0, n_writers, 1, 1).selectExpr(
        "int(id) AS writer_no"
    )
    return (
        batches.unionByName(writers, allowMissingColumns=True)
        .groupBy("writer_no")
        .agg(
            total(F.col("rows_stored")).alias("rows_stored"),
            total(F.col("rows_failed")).alias("rows_failed"),
            F.count("batch_no").alias("n_batches"),
            F.count_if(F.col("rows_failed") > 0).alias("n_abandoned"),
            total(F.col("attempts")).alias("n_attempts"),
        )
    )


def _send(
    client: SinkClient, batch_no: int, batch: pa.Table, max_attempts: int
) -> tuple[np.ndarray, int, str | None]:
    """Send a batch, retrying it in full until no row fails or ``max_attempts`` is reached.

    Return a mask of stored rows, the attempt count, and the last attempt's error, if any.
    """
    is_stored = np.zeros(len(batch), bool)
    for attempt in range(1, max_attempts + 1):
        is_accepted = np.ones(len(batch), bool)
        error = None
        try:
            rejected_indices = client.send(batch_no, batch)
        except Exception as exc:
            rejected_indices, error = range(len(batch)), repr(exc)
        is_accepted[np.asarray(rejected_indices, np.intp)] = False
        is_stored |= is_accepted
        if is_accepted.all():
            return is_stored, attempt, None
    return is_stored, max_attempts, error


class FolderClient:
    """Writes each batch as one Parquet file, rejecting rows with a null ``embedding``."""

    def __init__(self, folder: str, writer_no: int):
        self._files, self._folder = resolve_filesystem(folder)
        self._writer_no = writer_no
        self._files.create_dir(self._folder)

    def send(self, batch_no: int, batch: pa.Table) -> Sequence[int]:
        is_valid = batch["embedding"].is_valid()
        path = (
            f"{self._folder}/writer-{self._writer_no:05d}-batch-{batch_no:09d}.parquet"
        )
        pq.write_table(
            batch.filter(is_valid), path, filesystem=self._files, use_dictionary=False
        )
        return np.flatnonzero(~is_valid.to_numpy())

    def close(self) -> None:
        """No-op: no connection is kept open between batches."""


class FlakyFolderClient(FolderClient):
    """Simulates an overloaded server for test runs by failing each batch's first attempt."""

    _last_batch_no = None

    def send(self, batch_no: int, batch: pa.Table) -> Sequence[int]:
        if batch_no != self._last_batch_no:
            self._last_batch_no = batch_no
            raise ConnectionError("the sink is busy")
        return super().send(batch_no, batch)
