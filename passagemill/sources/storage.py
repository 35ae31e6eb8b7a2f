"""Helpers for paths, Parquet output and small metadata files on any Spark-supported file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SUCCESS_MARKER = "_SUCCESS"

_OUTPUT_FILES_GLOB = "{part-*.parquet,_SUCCESS,_temporary,.*.crc}"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def join_path(root: str, *segments: str) -> str:
    return "/".join([str(root).rstrip("/"), *segments])


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="passagemill-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique URI in the shared directory."""
    return join_path(
        qualify_path(spark, shared_folder(spark)), f"{purpose}-{uuid.uuid4().hex}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to, without a trailing slash."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory, so it survives executor loss.

    Unlike ``checkpoint()``, this preserves column pruning and gives the optimizer accurate sizes.
    """
    path = scratch_path(df.sparkSession, "step")
    _scoped_scratch_paths.get([]).append(path)
    return save_and_reload(df, path)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Materialize ``df`` and return it with the row count and ``metrics`` observed on write."""
    observation = Observation()
    aggregates = (F.count("*"), *metrics)
    named_metrics = {
        f"measure_{i}": aggregate for i, aggregate in enumerate(aggregates)
    }
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        )
    )
    return materialized_df, *map(observation.get.get, named_metrics)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created within this context."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.range(1).select().limit(0).to(schema.toNullable())


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a zstd Parquet writer that writes a success marker once all files are committed."""
    options = {
        "compression": "zstd",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    # Vector components rarely repeat, and attempting dictionary encoding doubles the write time.
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            options[f"parquet.enable.dictionary#{field.name}.list.element"] = "false"
    return df.write.format("parquet").options(**options)


def write_parquet(
    df: DataFrame, path: str, *, replace: bool = False, partition_by: Sequence[str] = ()
) -> int:
    """Write a DataFrame as Parquet and return the row count.

    Fail if the path exists, unless ``replace`` is set and it holds unpartitioned Parquet output.
    The existing output stays in place until the new one is complete; see `publish_directory`.
    """
    spark = df.sparkSession
    if replace and exists(spark, path):
        if _has_unexpected_files(spark, path):
            raise FileExistsError(
                f"{path} holds something other than an earlier Parquet output"
            )
        with draft_folder(
            spark, qualify_path(spark, path).rpartition("/")[0]
        ) as staging_dir:
            n_rows = write_parquet(df, staging_dir, partition_by=partition_by)
            publish_directory(spark, staging_dir, path)
        return n_rows
    observation = Observation()
    writer = create_parquet_writer(
        df.observe(observation, F.count("*").alias("n_rows"))
    )
    writer.partitionBy(*partition_by).save(path)
    return observation.get["n_rows"]


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path under ``parent`` that readers ignore, and delete it on exit."""
    path = join_path(parent, f".{uuid.uuid4().hex}.draft")
    try:
        yield path
    finally:
        fs, staging_dir = _resolve_hadoop_path(spark, path)
        fs.delete(staging_dir, True)


def publish_directory(spark: SparkSession, finished: str, path: str) -> None:
    """Move a directory to ``path``, backing up existing data to a sibling ``.*.replaced`` path."""
    fs, target = _resolve_hadoop_path(spark, qualify_path(spark, path))
    moves = [(_resolve_hadoop_path(spark, finished)[1], target)]
    if fs.exists(target):
        backup_path = target.getParent().suffix(
            f"/.{target.getName()}.{uuid.uuid4().hex}.replaced"
        )
        moves.insert(0, (target, backup_path))
    if not all(fs.rename(*move) for move in moves):
        raise OSError(f"could not put {finished} in place of {path}")


def save_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    create_parquet_writer(df).partitionBy(*partition_by).save(path)
    reloaded_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded_df.select(*df.columns) if partition_by else reloaded_df


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains the success marker of a completed write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def write_success_marker(spark: SparkSession, folder: str) -> None:
    fs, marker = _resolve_hadoop_path(spark, join_path(folder, SUCCESS_MARKER))
    fs.create(marker).close()


def list_complete_partitions(spark: SparkSession, root: str, column: str) -> list[str]:
    """Return the sorted values of complete ``column=value`` partitions directly under ``root``."""
    fs, pattern = _resolve_hadoop_path(
        spark, join_path(root, f"{column}=*", SUCCESS_MARKER)
    )
    if not (markers := fs.globStatus(pattern)):
        return []
    # Fetch all paths from the JVM as one string to avoid several Py4J round trips per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(markers)
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(re.findall(f"/{re.escape(column)}=([^/]*)/{SUCCESS_MARKER}", listing))


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    _write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(read_bytes(spark, path))


def write_model_table(spark: SparkSession, path: str, table: pa.Table) -> None:
    """Write an in-memory table of model parameters as a single Parquet file."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, compression="zstd", use_dictionary=False)
    _write_bytes(spark, path, buffer.getvalue().to_pybytes())


def read_model_table(spark: SparkSession, path: str) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(read_bytes(spark, path))).read()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, source = _resolve_hadoop_path(spark, path)
    if not fs.exists(source):
        raise FileNotFoundError(path)
    stream = fs.open(source)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _has_unexpected_files(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    patterns = (hadoop_path.suffix(f"/{glob}") for glob in ("*", _OUTPUT_FILES_GLOB))
    all_entries, expected_entries = (
        fs.globStatus(pattern) or [] for pattern in patterns
    )
    return fs.isFile(hadoop_path) or len(all_entries) > len(expected_entries)


def _write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a staging file and then rename it, so that readers never see a partial write."""
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    staging_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(staging_path, target):
        raise OSError(f"could not put {path} in place")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and path for a URI, using the session's credentials."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str) -> Any:
    """Look up a JVM class in one call. Chained attributes would search the classpath per dot."""
    return getattr(spark._jvm, name)
