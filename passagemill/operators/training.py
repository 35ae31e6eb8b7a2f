"""Model training helpers: bounded sampling for initialization, and distributed sums."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagemill.functions.matrices import (
    row_slices,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from passagemill.operators.partitioning import get_max_tasks
from passagemill.operators.search import filter_valid_vectors

SEED = 0

_VALUES_PER_BLOCK = 1024
_BLOCKS_PER_BATCH = 256
_BLOCK_SUMS_SCHEMA = "block_no bigint, amounts array<double>"

Statistic = Callable[[np.ndarray], np.ndarray]


def sample_unit_vectors(
    rows: DataFrame, dim: int, sample_size: int, n_rows: int
) -> np.ndarray:
    """Uniformly sample about ``sample_size`` unit vectors from ``n_rows`` rows, in random order.

    The sample is only used to initialize a model. If most vectors are invalid, sampling is retried
    with a larger fraction.
    """
    fraction = min(1.0, sample_size / max(n_rows, 1))
    vectors = filter_valid_vectors(
        rows.select("embedding").sample(fraction, SEED), dim
    ).toArrow()["embedding"]
    if fraction < 1 and 4 * len(vectors) < sample_size:
        return sample_unit_vectors(rows, dim, sample_size, n_rows // 4)
    if len(vectors) == 0:
        return np.empty((0, dim))
    return np.random.default_rng(SEED).permutation(normalize_rows(to_matrix(vectors)))


class VectorPasses:
    """Context manager that caches a DataFrame's valid vectors for multiple passes.

    Vectors are cached as packed matrices, which makes later passes several times cheaper than
    decoding the arrays again. Partitions lost with an executor are recomputed.
    """

    def __init__(self, rows: DataFrame, dim: int):
        vectors = filter_valid_vectors(rows, dim).select(
            F.col("embedding").cast("array<float>")
        )
        self._dim = dim
        self._packed = vectors.mapInArrow(_pack_embeddings, "matrix binary")

    def __enter__(self) -> "VectorPasses":
        self._packed.persist()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._packed.unpersist()

    def sum(self, statistic: Statistic, shape: tuple) -> np.ndarray:
        """Compute `sum_over_vectors` from the cached vectors."""
        dim = self._dim

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            arrays = (
                np.frombuffer(packed.as_buffer(), np.float32)
                for packed in batch["matrix"]
            )
            return sum(statistic(array.reshape(-1, dim)) for array in arrays)

        return sum_over_batches(self._packed, sum_batch, shape)


def sum_over_vectors(
    rows: DataFrame, dim: int, statistic: Statistic, shape: tuple
) -> np.ndarray:
    """Sum ``statistic(matrix)``, an array of the given shape, over all batches of valid vectors."""
    vectors = filter_valid_vectors(rows, dim).select("embedding")
    return sum_over_batches(
        vectors, lambda batch: statistic(to_matrix(batch["embedding"])), shape
    )


def sum_over_batches(
    rows: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum a fixed-shape statistic over all Arrow batches, collecting only the total to the driver.

    Each task's partial sum is shuffled in fixed-size blocks, and all-zero blocks are skipped.
    """
    size = math.prod(shape)
    blocked_shape = math.ceil(size / _VALUES_PER_BLOCK), _VALUES_PER_BLOCK

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.zeros(blocked_shape)
        for batch in batches:
            blocks.ravel()[:size] += statistic(batch).ravel()
        nonzero_indices = np.flatnonzero(blocks.any(axis=1))
        for start in range(0, len(nonzero_indices), _BLOCKS_PER_BATCH):
            indices = nonzero_indices[start : start + _BLOCKS_PER_BATCH]
            yield pa.record_batch(
                {"block_no": indices, "amounts": to_vectors(blocks[indices])}
            )

    # Each task aggregates many splits, so shuffle size scales with the cluster, not the data.
    partials = rows.coalesce(get_max_tasks(rows.sparkSession)).mapInArrow(
        sum_partition, _BLOCK_SUMS_SCHEMA
    )
    sums = (
        partials.groupBy("block_no")
        .applyInArrow(_sum_block_partials, _BLOCK_SUMS_SCHEMA)
        .toArrow()
    )
    total = np.zeros(blocked_shape)
    if sums.num_rows:
        total[sums["block_no"].to_numpy()] = to_matrix(sums["amounts"])
    return total.ravel()[:size].reshape(shape)


def _sum_block_partials(partials: pa.Table) -> pa.Table:
    block_sum = to_vectors(to_matrix(partials["amounts"]).sum(axis=0, keepdims=True))
    return pa.table({"block_no": partials["block_no"][:1], "amounts": block_sum})


def _pack_embeddings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = to_matrix(batch["embedding"])
        for row_slice in row_slices(*matrix.shape):
            yield pa.record_batch({"matrix": [matrix[row_slice].tobytes()]})
