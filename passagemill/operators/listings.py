"""Queries over an object listing with columns ``object_key, last_modified, size_bytes``.

The listing is an object store inventory or the result of `passagemill.sources.files.list_files`.
Prefixes are matched literally, and timestamps are UTC regardless of the session time zone.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagemill.functions.aggregates import total
from passagemill.sources.storage import SUCCESS_MARKER


def filter_by_prefix(listing: DataFrame, prefix: str) -> DataFrame:
    """Return the objects at any depth under ``prefix``, including a key equal to the prefix."""
    return listing.filter(F.col("object_key").startswith(prefix))


def build_manifest(listing: DataFrame, prefix: str) -> DataFrame:
    """List objects with ``size_mb`` in decimal megabytes, rounded half-even to two places."""
    size_mb = F.bround(F.col("size_bytes").cast("decimal(19, 0)") / 1_000_000, 2).cast(
        "double"
    )
    return filter_by_prefix(listing, prefix).select(
        "object_key", "last_modified", size_mb.alias("size_mb")
    )


def latest_objects(
    listing: DataFrame, prefix: str, substrings: Sequence[str] = ("",)
) -> DataFrame:
    """For each of ``substrings``, return the latest object whose key contains it, if any.

    Timestamps are compared in whole seconds, and ties are broken by the smallest key.
    """
    seconds = (F.col("last_modified") - _start_of_day(date.min)).cast("bigint")
    latest = F.min(F.struct((-seconds).alias("age"), "object_key", "last_modified"))
    return (
        filter_by_prefix(listing, prefix)
        .withColumn("to_match", F.explode(F.lit(list(substrings))))
        .filter(F.col("object_key").contains(F.col("to_match")))
        .groupBy("to_match")
        .agg(latest.alias("newest"))
        .select("to_match", "newest.object_key", "newest.last_modified")
    )


def expired_objects(listing: DataFrame, prefix: str, cutoff: date) -> DataFrame:
    """Return objects last modified before the cutoff date, excluding a key equal to the prefix."""
    is_expired = F.col("last_modified") < _start_of_day(cutoff)
    return filter_by_prefix(listing, prefix).filter(
        is_expired & (F.col("object_key") != prefix)
    )


def plan_copy(listing: DataFrame, source_prefix: str, target_prefix: str) -> DataFrame:
    """Return ``source_key, target_key, size_bytes`` and, if a target exists, ``replaced_bytes``."""
    relative_key = F.substr("object_key", F.lit(len(source_prefix) + 1))
    copies = filter_by_prefix(listing, source_prefix).select(
        F.col("object_key").alias("source_key"),
        F.concat(F.lit(target_prefix), relative_key).alias("target_key"),
        "size_bytes",
    )
    existing = filter_by_prefix(listing, target_prefix).select(
        F.col("object_key").alias("target_key"),
        F.col("size_bytes").alias("replaced_bytes"),
    )
    return copies.join(existing, "target_key", "left").select(
        *copies.columns, "replaced_bytes"
    )


def summarize_snapshots(listing: DataFrame, prefix: str) -> DataFrame:
    """Summarize each ``<prefix><date>`` folder; ``is_current`` marks the latest complete one.

    For `SnapshotStore` folders, the prefix ends in ``exec_date=``.
    """
    relative_key = F.substr("object_key", F.lit(len(prefix) + 1))
    folder = F.regexp_extract(
        relative_key, r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1
    )
    file_name = F.substr(relative_key, F.lit(len("YYYY-MM-DD/") + 1))
    is_data_file = file_name.endswith(".parquet") & ~file_name.contains("/")
    snapshots = (
        filter_by_prefix(listing, prefix)
        .groupBy(folder.alias("folder"))
        .agg(
            F.count_if(is_data_file).alias("n_files"),
            total(F.col("size_bytes"), is_data_file).alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
            F.bool_or(file_name == SUCCESS_MARKER).alias("is_complete"),
        )
    )
    exec_date = F.col("folder").try_cast("date").alias("exec_date")
    with_dates = snapshots.select(exec_date, "*").drop("folder")
    # An unpartitioned window is safe here: there is at most one row per calendar day.
    latest = F.max(F.when(F.col("is_complete"), F.col("exec_date"))).over(
        Window.partitionBy()
    )
    valid_snapshots = with_dates.filter(F.col("exec_date").isNotNull())
    return valid_snapshots.withColumn(
        "is_current", F.col("exec_date").eqNullSafe(latest)
    )


def _start_of_day(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")
