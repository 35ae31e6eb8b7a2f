"""Test helpers for comparing results and inspecting query plans."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passagemill.functions.matrices import to_vectors
from passagemill.sources.tables import get_table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in (table.stem for table in Path(data_dir).glob("*.parquet")):
            path = get_table_path(data_dir, table_name)
            file_pattern = (
                os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            )
            connection.read_parquet(file_pattern).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid a Python task per partition."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def generate_clustered_vectors(
    n_vectors: int, n_topics: int, seed: int = 0
) -> np.ndarray:
    """Generate 64-dimensional vectors clustered around ``n_topics`` random centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_topics, 64))[rng.integers(n_topics, size=n_vectors)]
    return (centroids + 0.3 * rng.normal(size=centroids.shape)).astype(np.float32)


def create_vector_df(
    spark: SparkSession, vectors: np.ndarray, id_col: str
) -> DataFrame:
    """Create a DataFrame with an ``embedding`` column and zero-based IDs in ``id_col``."""
    columns = {
        id_col: np.arange(len(vectors)),
        "embedding": to_vectors(vectors.astype(np.float32)),
    }
    return spark.createDataFrame(pa.table(columns))


def inject_task_failure(df: DataFrame, condition: str, column: str) -> DataFrame:
    """Make evaluating ``column`` fail the task for rows that match ``condition``."""
    failing_col = F.when(
        F.expr(condition), F.raise_error("stopped on purpose")
    ).otherwise(F.col(column))
    return df.repartition(4).withColumn(column, failing_col)


def get_file_mtimes(root: str | Path) -> dict[str, int]:
    """Return the mtime of every file under a local directory, keyed by relative path."""
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if any are given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and float rounding errors."""
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    non_float_indices = [
        i
        for i, (_, type_name) in enumerate(_get_schema_signature(actual))
        if not _is_float(type_name)
    ]

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows, key=lambda row: _sort_key([row[i] for i in non_float_indices])
        )

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _is_float(type_name: str) -> bool:
    return type_name.endswith(("float", "double"))


def _sort_key(values) -> list:
    return [(value is not None, value) for value in values]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-13)
    return got == wanted
