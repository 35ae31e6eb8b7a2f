"""Helpers for converting and processing Arrow columns and NumPy matrices inside a task."""

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa

# Approximate element limit for intermediate score matrices, to bound task memory.
MAX_SCORES_PER_BATCH = 1 << 21

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """View a non-empty column of equal-length vectors as a matrix with one row per vector."""
    return _contiguous(vectors).flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list column with the same element type."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise float64 dot products. Results do not depend on row position in a batch."""
    return np.einsum(
        "ij,ij->i", np.asarray(left, np.float64), np.asarray(right, np.float64)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in float64, leaving zero rows unchanged."""
    normalized = np.array(matrix, np.float64)
    norms = np.sqrt(row_dots(normalized, normalized))
    normalized /= np.where(norms > 0, norms, 1)[:, None]
    return normalized


def row_slices(n_rows: int, elements_per_row: int) -> Iterator[slice]:
    """Yield consecutive row slices of up to `MAX_SCORES_PER_BATCH` elements (at least one row)."""
    batch_size = max(1, MAX_SCORES_PER_BATCH // max(1, elements_per_row))
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def sum_by_group(
    matrix: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum matrix rows by zero-based group id."""
    dim = matrix.shape[1]
    flat_indices = (group_ids.astype(np.int64)[:, None] * dim + np.arange(dim)).ravel()
    return np.bincount(flat_indices, matrix.ravel(), n_groups * dim).reshape(
        n_groups, dim
    )


def factorize(values: ArrowColumn) -> np.ndarray:
    """Encode a column's distinct values as zero-based integer codes. Null gets its own code."""
    encoded = _contiguous(values).dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64)


def split_by(table: pa.Table, column: str | None) -> dict[Any, pa.Table]:
    """Group rows by ``column``, preserving order. With no column, all rows have the key ``None``."""
    if table.num_rows == 0:
        return {}
    if column is None:
        return {None: table}
    codes = factorize(table[column])
    group_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return {
        table[column][indices[0]].as_py(): table.take(indices)
        for indices in group_indices
    }


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of ``batch_size`` rows. The last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while batch.num_rows:
            batch_slice = batch.slice(0, batch_size - n_buffered)
            batch = batch.slice(batch_slice.num_rows)
            buffer.append(batch_slice)
            n_buffered += batch_slice.num_rows
            if n_buffered == batch_size:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
