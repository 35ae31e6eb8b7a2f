"""Block nested-loop join of a probe table with a large table, without materializing all pairs.

A kernel receives a bounded block from each side and returns a reduced result, such as the top-k
rows per probe. Each probe is compared with each row of its group in exactly one kernel call.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passagemill.functions.matrices import rebatch, split_by
from passagemill.operators.partitioning import get_max_tasks
from passagemill.session import run_concurrently
from passagemill.settings import BLOCK_LIMIT, BROADCAST_LIMIT
from passagemill.sources.storage import materialize_with_metrics, create_empty_df

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

_PROBE_BLOCKS = "_probe_blocks"
_ROW_BLOCKS = "_row_blocks"
_TILE_KEY = ["_task", "_tile"]

# A kernel's output for a probe uses several times the memory of the probe itself.
_PROBES_PER_CALL = 8192


def block_join(
    probes: DataFrame,
    rows: DataFrame,
    kernel: Kernel,
    schema: StructType,
    row_bytes: int,
    on: str | None = None,
) -> DataFrame:
    """Run ``kernel`` over blocks of both tables, whose rows are at most ``row_bytes`` each.

    ``on`` is a join key in ``rows`` with bounded cardinality, such as an index cell. In ``probes``,
    that column is an array of the key values that the probe joins to.

    Probes within the broadcast limit are broadcast, and ``rows`` is scanned without a shuffle, once
    per probe block; materialize it if it is expensive to compute. Larger probe tables use
    `tile_join`.
    """
    if on is not None:
        routed = RoutedProbes(probes, on)
        return routed.join(probes.drop(on).columns, rows, kernel, schema, row_bytes)
    limit = BROADCAST_LIMIT.rows(rows.sparkSession, row_bytes)
    collected_probes = probes.limit(limit + 1).toArrow()
    if collected_probes.num_rows > limit:
        return tile_join(probes, rows, kernel, schema, row_bytes)
    return _broadcast_join(collected_probes, rows, kernel, schema, row_bytes, None)


class RoutedProbes:
    """Probes with an array of join keys in ``on``, materialized into ``table`` along with metrics."""

    def __init__(self, probes: DataFrame, on: str, *metrics: Column):
        size_metrics = F.count_if(F.size(on) > 0), F.sum(F.size(on))
        self.on = on
        self.table, _, self.n_probes, self.n_meetings, *self.measures = (
            materialize_with_metrics(probes, *size_metrics, *metrics)
        )

    def join(
        self,
        columns: list[str],
        rows: DataFrame,
        kernel: Kernel,
        schema: StructType,
        row_bytes: int,
    ) -> DataFrame:
        """Run `block_join` on the given ``columns`` of the probes that have at least one join key."""
        spark = rows.sparkSession
        if self.n_probes == 0:
            return create_empty_df(spark, schema)
        probes = self.table.where(F.size(self.on) > 0).select(*columns, self.on)
        avg_key_bytes = math.ceil(8 * self.n_meetings / self.n_probes)
        if self.n_probes > BROADCAST_LIMIT.rows(spark, row_bytes + avg_key_bytes):
            return tile_join(probes, rows, kernel, schema, row_bytes, self.on)
        return _broadcast_join(
            probes.toArrow(), rows, kernel, schema, row_bytes, self.on
        )


def _broadcast_join(
    probes: pa.Table,
    rows: DataFrame,
    kernel: Kernel,
    schema: StructType,
    row_bytes: int,
    on: str | None,
) -> DataFrame:
    """Shard the probes across scans so that each scan compares a row with about one probe block.

    This bounds a task's work to one block times one input split. Growth on either side adds tasks
    instead of lengthening them, and each task loads only its own shard of the probes.
    """
    if probes.num_rows == 0:
        return create_empty_df(rows.sparkSession, schema)
    max_group_size = max(map(len, _probes_by_group(probes, on).values()))
    n_shards = math.ceil(
        max_group_size / BLOCK_LIMIT.rows(rows.sparkSession, row_bytes)
    )
    shards = (
        probes.take(np.arange(i, probes.num_rows, n_shards)) for i in range(n_shards)
    )
    scans = (
        _scan_with_probes(shard, rows, kernel, schema, row_bytes, on)
        for shard in shards
    )
    return reduce(DataFrame.union, scans)


def _scan_with_probes(
    probes: pa.Table,
    rows: DataFrame,
    kernel: Kernel,
    schema: StructType,
    row_bytes: int,
    on: str | None,
) -> DataFrame:
    spark = rows.sparkSession
    indices_by_group = _probes_by_group(probes, on)
    probes_bc = spark.sparkContext.broadcast(
        (probes.drop_columns(on or []).combine_chunks(), indices_by_group)
    )
    block_rows = BLOCK_LIMIT.rows(spark, row_bytes)
    batch_size = min(block_rows, _PROBES_PER_CALL)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_probes, indices = probes_bc.value
        for block in rebatch(batches, block_rows):
            for group, row_block in split_by(block, on).items():
                for start in range(0, len(indices[group]), batch_size):
                    probe_block = all_probes.take(
                        indices[group][start : start + batch_size]
                    )
                    yield from kernel(probe_block, row_block).to_batches()
            pa.default_memory_pool().release_unused()

    probed_rows = (
        rows if on is None else rows.where(F.col(on).isin(list(indices_by_group)))
    )
    # Each task reduces its blocks' results map-side, so fewer tasks shuffle less data.
    return probed_rows.coalesce(get_max_tasks(spark)).mapInArrow(scan_partition, schema)


def tile_join(
    probes: DataFrame,
    rows: DataFrame,
    kernel: Kernel,
    schema: StructType,
    row_bytes: int,
    on: str | None = None,
) -> DataFrame:
    """Run a shuffle-based `block_join` on two large tables without duplicate rows.

    Each side of a group is hash-partitioned into blocks according to its size, and each pair of
    blocks is one tile of a cogroup. A skewed group therefore produces more tiles, not larger ones.
    Both tables are read twice, first for counts, so materialize them if they are expensive to
    compute.
    """
    spark = rows.sparkSession
    arrow_schema = to_arrow_schema(schema)
    if on is not None:
        probes = probes.withColumn(on, F.explode(on))
    sizes = run_concurrently(
        spark,
        lambda: _count_rows_by_group(probes, on),
        lambda: _count_rows_by_group(rows, on),
    )
    grids, n_tiles = _plan_tile_grids(*sizes, BLOCK_LIMIT.rows(spark, row_bytes))
    if n_tiles == 0:
        return create_empty_df(spark, schema)
    # Tiles are compute-heavy relative to their size, so assign them to tasks round-robin
    # instead of hash partitioning and then coalescing by size.
    n_tasks = min(n_tiles, get_max_tasks(spark))

    def group_by_tile(df: DataFrame, own: str, other: str) -> GroupedData:
        """Hash each row into one block of its own side and replicate it per block of the other."""
        replica_id = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        block_ids = {
            own: F.pmod(F.xxhash64(*df.columns), F.col(own)),
            other: F.col("_copy"),
        }
        tile_id = (
            F.col("_first_tile")
            + block_ids[_PROBE_BLOCKS] * F.col(_ROW_BLOCKS)
            + block_ids[_ROW_BLOCKS]
        )
        task_id = (tile_id % n_tasks).cast("int")
        replicated = _with_grid(df, grids, on).withColumn("_copy", replica_id)
        # toDF also assigns new attribute IDs, so both sides can derive from the same DataFrame.
        tiled = replicated.select(*df.columns, task_id, tile_id).toDF(
            *df.columns, *_TILE_KEY
        )
        return tiled.repartitionById(n_tasks, "_task").groupBy(*_TILE_KEY)

    def apply_kernel(probe_block: pa.Table, row_block: pa.Table) -> pa.Table:
        if probe_block.num_rows == 0 or row_block.num_rows == 0:
            return arrow_schema.empty_table()
        result = kernel(
            probe_block.drop_columns(_TILE_KEY), row_block.drop_columns(_TILE_KEY)
        )
        return result.cast(arrow_schema)

    probe_tiles = group_by_tile(probes, own=_PROBE_BLOCKS, other=_ROW_BLOCKS)
    row_tiles = group_by_tile(rows, own=_ROW_BLOCKS, other=_PROBE_BLOCKS)
    return probe_tiles.cogroup(row_tiles).applyInArrow(apply_kernel, schema)


def _probes_by_group(probes: pa.Table, on: str | None) -> dict[Any, np.ndarray]:
    """Map each group to the row indices of the probes that join to it."""
    if on is None:
        return {None: np.arange(probes.num_rows)}
    key_lists = probes[on].combine_chunks()
    exploded = pa.table(
        {"group": key_lists.flatten(), "probe": key_lists.value_parent_indices()}
    )
    return {
        group: rows["probe"].to_numpy()
        for group, rows in split_by(exploded, "group").items()
    }


def _plan_tile_grids(
    n_probes: dict[Any, int], n_rows: dict[Any, int], block_rows: int
) -> tuple[dict[Any, dict[str, int]], int]:
    """Return a tile grid per group present on both sides, largest first, and the total tile count."""
    grids, n_tiles = {}, 0
    for group in sorted(
        n_probes.keys() & n_rows.keys(), key=lambda g: -n_probes[g] * n_rows[g]
    ):
        n_probe_blocks, n_row_blocks = (
            math.ceil(sizes[group] / block_rows) for sizes in (n_probes, n_rows)
        )
        grids[group] = {
            _PROBE_BLOCKS: n_probe_blocks,
            _ROW_BLOCKS: n_row_blocks,
            "_first_tile": n_tiles,
        }
        n_tiles += n_probe_blocks * n_row_blocks
    return grids, n_tiles


def _with_grid(
    df: DataFrame, grids: dict[Any, dict[str, int]], on: str | None
) -> DataFrame:
    if on is None:
        return df.withColumns(
            {name: F.lit(n).cast("bigint") for name, n in grids[None].items()}
        )
    grid_table = pa.Table.from_pylist(
        [{on: group, **grid} for group, grid in grids.items()]
    )
    return df.join(F.broadcast(df.sparkSession.createDataFrame(grid_table)), on)


def _count_rows_by_group(df: DataFrame, on: str | None) -> dict[Any, int]:
    if on is not None:
        return dict(df.groupBy(on).count().collect())
    n_rows = df.count()
    return {None: n_rows} if n_rows else {}
