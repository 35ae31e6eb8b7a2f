"""Deduplication, top-k and prefix sums that avoid shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from passagemill.settings import BLOCK_LIMIT
from passagemill.sources.storage import materialize

_BUCKET_BITS = 16
_BYTES_PER_SUBTOTAL = 64


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int | Column,
    rank_col: str,
    largest_k: int | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``rank_col``.

    If ``k`` is a constant, or ``largest_k`` gives its maximum over all groups, Spark limits each
    group to that many rows per partition before the shuffle.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    if largest_k is not None:
        ranked = ranked.filter(F.col(rank_col) <= largest_k)
    return ranked.filter(F.col(rank_col) <= k)


def with_exclusive_prefix_sum(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over all preceding rows in each ``within`` group.

    Rows are sorted ascending by the non-null ``order_by`` columns. The last must be an integer that
    makes the order unique; any others must have low cardinality, such as lengths or dates.

    A single window would sort an entire group in one task. Instead, rows are bucketed by the high
    bits of that integer and each bucket is summed independently. If there are still too many bucket
    totals for one window, they are bucketed recursively. This bounds every window regardless of
    gaps or skew, and since nothing is sampled, recomputed tasks produce the same results.
    """
    *leading_cols, position_col = order_by
    prepared = df.withColumns(
        {"_position": F.col(position_col).cast("bigint"), "_amount": amount}
    )
    summed = _with_bucketed_prefix_sum(
        prepared, list(within), leading_cols, bits_left=64
    )
    return summed.select(*df.columns, F.col("_before").alias(output_col))


def _with_bucketed_prefix_sum(
    df: DataFrame, within: list[str], leading_cols: list[str], bits_left: int
) -> DataFrame:
    """Add the exclusive prefix sum ``_before`` to rows with ``_position`` and ``_amount``."""
    bucket_key = [*within, *leading_cols, "_bucket"]
    bucketed = df.withColumn("_bucket", F.shiftright("_position", _BUCKET_BITS))
    totals = materialize(
        bucketed.groupBy(*bucket_key).agg(F.sum("_amount").alias("_amount"))
    )
    totals = totals.withColumnRenamed("_bucket", "_position")
    if bits_left > _BUCKET_BITS and totals.count() > BLOCK_LIMIT.rows(
        df.sparkSession, _BYTES_PER_SUBTOTAL
    ):
        totals = _with_bucketed_prefix_sum(
            totals, within, leading_cols, bits_left - _BUCKET_BITS
        )
    else:
        window = Window.partitionBy(*within).orderBy(*leading_cols, "_position")
        totals = totals.withColumn("_before", _sum_preceding_rows(window))
    offsets = totals.drop("_amount").withColumnsRenamed(
        {"_position": "_bucket", "_before": "_offset"}
    )

    local_prefix_sum = _sum_preceding_rows(
        Window.partitionBy(*bucket_key).orderBy("_position")
    )
    joined = bucketed.withColumn("_inside", local_prefix_sum).join(offsets, bucket_key)
    return joined.select(
        *df.columns, (F.col("_offset") + F.col("_inside")).alias("_before")
    )


def _sum_preceding_rows(window: WindowSpec) -> Column:
    running_total = F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return running_total - F.col("_amount")
