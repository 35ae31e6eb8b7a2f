"""Distributed listing, copying and expiration of the files in a directory tree.

Spark's file source skips empty files and names that start with ``_`` or ``.``, which excludes
marker files. Tasks therefore use ``pyarrow.fs``, which reads ``file``, ``hdfs``, ``s3``,
``gs`` and ``abfs`` URIs using credentials from the executor environment.
"""

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.functions.aggregates import total
from passagemill.operators.listings import expired_objects
from passagemill.operators.partitioning import get_task_slots
from passagemill.sources.storage import (
    SUCCESS_MARKER,
    materialize,
    qualify_path,
    scratch_path,
)

_LISTING_SCHEMA = "object_key string, last_modified timestamp_ntz, size_bytes bigint, is_folder boolean"
_COPY_BUFFER_BYTES = 8 << 20
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI."""
    scheme, separator, rest = uri.partition(":")
    if separator and "/" not in scheme:
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    fs, path = pafs.FileSystem.from_uri(uri)
    return fs, path.rstrip("/")


def list_files(spark: SparkSession, root: str, fan_out_levels: int = 1) -> DataFrame:
    """Return ``object_key, last_modified, size_bytes`` for each file under ``root``, if it exists.

    Keys are relative to the root. Directories found in the first ``fan_out_levels`` levels are
    repartitioned across all tasks, which then list them recursively.
    """
    root = qualify_path(spark, root)
    root_entry = [
        F.lit(""),
        F.lit(None).cast("timestamp_ntz"),
        F.lit(None).cast("bigint"),
        F.lit(True),
    ]
    entries = spark.range(1, numPartitions=1).select(*root_entry)
    entries = entries.toDF("object_key", "last_modified", "size_bytes", "is_folder")
    for _ in range(fan_out_levels):
        expanded_df = entries.mapInArrow(
            partial(_expand_folders, root, False), _LISTING_SCHEMA
        )
        entries = expanded_df.repartition(get_task_slots(spark))
    files = entries.mapInArrow(partial(_expand_folders, root, True), _LISTING_SCHEMA)
    return files.filter(~F.col("is_folder")).drop("is_folder")


def copy_files(spark: SparkSession, source_root: str, target_root: str) -> int:
    """Copy all files to ``target_root``, preserving relative paths, and return the file count.

    Existing files are overwritten, so a task or the whole copy is safe to retry. Success markers
    are copied last so that a new directory does not appear complete before all its data is copied.
    """
    source_root, target_root = qualify_path(spark, source_root), qualify_path(
        spark, target_root
    )
    longer_path, shorter_path = sorted(
        [f"{source_root}/", f"{target_root}/"], key=len, reverse=True
    )
    if longer_path.startswith(shorter_path):
        raise ValueError(f"{source_root} and {target_root} overlap")

    def copy_batch(keys: list[str]) -> None:
        (source_fs, source_dir), (target_fs, target_dir) = resolve_filesystem(
            source_root
        ), resolve_filesystem(target_root)
        for parent_dir in {f"{target_dir}/{key}".rpartition("/")[0] for key in keys}:
            target_fs.create_dir(parent_dir)
        for key in keys:
            with (
                source_fs.open_input_stream(
                    f"{source_dir}/{key}", compression=None
                ) as reader,
                target_fs.open_output_stream(
                    f"{target_dir}/{key}", compression=None
                ) as writer,
            ):
                while buffer := reader.read_buffer(_COPY_BUFFER_BYTES):
                    writer.write(buffer)

    files = materialize(list_files(spark, source_root))
    return sum(
        _for_each_file(files.filter(predicate), copy_batch)
        for predicate in (~_is_success_marker(), _is_success_marker())
    )


class RunFolder:
    """A new directory in the shared scratch space, with support for expiring old files.

    This library only expires files in these directories. For any other root, apply
    `expired_objects` to `list_files` and pass the keys to the storage system's bulk delete API.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._root = scratch_path(spark, purpose)

    @property
    def root(self) -> str:
        return self._root

    def expire(self, cutoff: date) -> int:
        """Delete files last modified before the start of the cutoff date and return the count.

        Success markers are deleted first so that a partially deleted directory does not appear
        complete.
        """
        root = self._root

        def delete_batch(keys: list[str]) -> None:
            fs, base_path = resolve_filesystem(root)
            # On a task retry, some files may already have been deleted.
            for info in fs.get_file_info([f"{base_path}/{key}" for key in keys]):
                if info.is_file:
                    fs.delete_file(info.path)

        expired_df = materialize(
            expired_objects(list_files(self._spark, root), "", cutoff)
        )
        return sum(
            _for_each_file(expired_df.filter(predicate), delete_batch)
            for predicate in (_is_success_marker(), ~_is_success_marker())
        )


def _is_success_marker() -> Column:
    return F.substring_index("object_key", "/", -1) == SUCCESS_MARKER


def _for_each_file(files: DataFrame, action: Callable[[list[str]], None]) -> int:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            action(batch["object_key"].to_pylist())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    keys = files.select("object_key").repartition(get_task_slots(files.sparkSession))
    return (
        keys.mapInArrow(process_partition, "n_files bigint")
        .agg(total(F.col("n_files")))
        .first()[0]
    )


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield file entries unchanged and replace each directory entry with its contents."""
    fs, base_path = resolve_filesystem(root)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        for key in batch["object_key"].filter(is_folder).to_pylist():
            dir_path = f"{base_path}/{key}".rstrip("/")
            selector = pafs.FileSelector(
                dir_path, allow_not_found=True, recursive=recursive
            )
            entries = [
                {
                    "object_key": info.path[len(base_path) + 1 :],
                    "last_modified": (
                        None if info.mtime_ns is None else info.mtime_ns // 1000
                    ),
                    "size_bytes": info.size,
                    "is_folder": not info.is_file,
                }
                for info in fs.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)
