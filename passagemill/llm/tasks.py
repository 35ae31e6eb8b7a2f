"""Helpers for running functions on size-limited Arrow batches inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.llm.arrays import as_binary, lengths_to_offsets, find_runs
from passagemill.session import limit_arrow_batch_size

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# Small records are batched into one message row per (sender, receiver) pair, because shuffling a
# row costs several times the size of such a record.
MESSAGE_SCHEMA = "receiver bigint, sender bigint, records binary"


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices within both limits. An oversized row gets its own slice."""
    row_offsets = lengths_to_offsets(sum(map(_row_bytes, batch.columns)))
    start = 0
    while start < batch.num_rows:
        n_fitting = (
            np.searchsorted(row_offsets, row_offsets[start] + max_bytes, "right")
            - 1
            - start
        )
        n_rows = min(max(n_fitting, 1), max_rows)
        yield batch.slice(start, n_rows)
        start += n_rows


def with_arrow_columns(
    df: DataFrame,
    batch_fn: Callable[..., Sequence[pa.Array | np.ndarray]],
    input_cols: Sequence[str | Column],
    output_schema: str,
    **batch_limits: int,
) -> DataFrame:
    """Add the columns declared in ``output_schema``, replacing any with the same name.

    ``batch_fn`` takes one Arrow array per input column and returns one array per output column.
    Only ``input_cols`` leave the JVM, and there is no shuffle. ``batch_limits`` are passed to
    `split_batch`.
    """
    schema = StructType.fromDDL(output_schema)
    names = schema.names

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in split_batch(
                pa.RecordBatch.from_struct_array(batch), **batch_limits
            ):
                yield pa.StructArray.from_arrays(batch_fn(*batch_slice.columns), names)
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    temp_col = temp_column_name()
    result_df = df.withColumn(temp_col, batch_udf(F.struct(*input_cols)))
    return result_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable:
    """Broadcast ``args`` and return a getter that tasks call to obtain ``factory(*args)``.

    Each Python worker builds the object once and reuses it, including its caches, across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def pack_messages(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Group records into one `MESSAGE_SCHEMA` row per receiver, preserving their order."""
    sort_keys = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts, lengths = find_runs(sort_keys[order])
    return pa.table(
        {
            "receiver": receivers[order[starts]].astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
            "records": as_binary(records.take(order), lengths_to_offsets(lengths)),
        }
    )


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.full(len(column), 8)
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
