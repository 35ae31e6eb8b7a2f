"""Snapshot maintenance plans based on the object store listing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from passagemill.operators import listings
from passagemill.sources.tables import read_table

SNAPSHOT_PREFIX = "snap/"
LIVE_PREFIX = "live/"
RETENTION_CUTOFF = date(2025, 3, 4)
LATEST_KEY_SUBSTRINGS = ("", "parquet", "_SUCCESS")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot object with its modification time and size in megabytes."""
    return listings.build_manifest(_read_listing(spark, data_dir), SNAPSHOT_PREFIX)


def latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot object overall, the latest data file and the latest marker."""
    return listings.latest_objects(
        _read_listing(spark, data_dir), SNAPSHOT_PREFIX, LATEST_KEY_SUBSTRINGS
    )


def expired_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot objects that the retention policy would delete."""
    return listings.expired_objects(
        _read_listing(spark, data_dir), SNAPSHOT_PREFIX, RETENTION_CUTOFF
    )


def copy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each snapshot object's target key under the live prefix and what it would overwrite."""
    return listings.plan_copy(
        _read_listing(spark, data_dir), SNAPSHOT_PREFIX, LIVE_PREFIX
    )


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dated snapshot's size and status, and flag the one the index job should load."""
    return listings.summarize_snapshots(_read_listing(spark, data_dir), SNAPSHOT_PREFIX)


def _read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_objects")
