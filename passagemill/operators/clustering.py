"""Train index cells with spherical k-means (Dhillon and Modha, 2001)."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from passagemill.functions.matrices import row_dots, sum_by_group, normalize_rows
from passagemill.operators.cells import Cells, cells_to_arrow
from passagemill.operators.training import (
    SEED,
    Statistic,
    VectorPasses,
    sample_unit_vectors,
    sum_over_vectors,
)
from passagemill.settings import BROADCAST_LIMIT

# An index of n rows gets sqrt(n) / 6 cells, because each cell is a directory of files and opening
# one costs far more than scoring a centroid. Once the row count quadruples, the index needs twice
# as many cells.
_CELLS_PER_SQRT_ROWS = 1 / 6
_CAPACITY_GROWTH_FACTOR = 4
_MIN_CAPACITY = 64

_SEEDING_ROWS = 2048
_SEEDING_ROWS_PER_CELL = 2
_SEEDING_ROUNDS = 32
_SEEDING_STEPS = 10


@dataclass(frozen=True, eq=False)
class Clustering:
    """Index cells with the count and sum of the unit vectors assigned to each."""

    cells: Cells
    sizes: np.ndarray
    sums: np.ndarray

    @property
    def total_cosines(self) -> np.ndarray:
        return row_dots(self.sums, self.cells.centroids)

    @property
    def mean_cosine(self) -> float:
        return self.total_cosines.sum() / max(self.sizes.sum(), 1)

    @property
    def gain(self) -> float:
        """The increase in mean cosine similarity from `recentred`, with assignments held fixed."""
        return (
            np.linalg.norm(self.sums, axis=1).sum() / max(self.sizes.sum(), 1)
            - self.mean_cosine
        )

    def recentred(self) -> Cells:
        """Recompute centroids as normalized cell means. Empty or zero-sum cells are unchanged."""
        has_nonzero_sum = self.sums.any(axis=1, keepdims=True)
        centroids = np.where(
            has_nonzero_sum, normalize_rows(self.sums), self.cells.centroids
        )
        return replace(self.cells, centroids=centroids)

    def without_empty_cells(self) -> "Clustering":
        """Drop empty cells and renumber the rest from 0, preserving order and membership."""
        non_empty = self.sizes > 0
        cells = replace(self.cells.subset(non_empty), ids=np.arange(non_empty.sum()))
        return Clustering(cells, self.sizes[non_empty], self.sums[non_empty])

    def report(self, spark: SparkSession) -> DataFrame:
        """Return ``cell_id, centroid, n_chunks, mean_cosine``. Empty cells have a null mean."""
        means = pa.array(self.total_cosines / self.sizes.clip(1), mask=self.sizes == 0)
        table = cells_to_arrow(self.cells).append_column(
            "n_chunks", pa.array(self.sizes)
        )
        return spark.createDataFrame(table.append_column("mean_cosine", means))


def refine_cells(df: DataFrame, dim: int, cells: Cells, n_iter: int) -> Clustering:
    """Run exactly ``n_iter`` k-means iterations over all valid vectors, then a final assignment."""
    with VectorPasses(df, dim) as vectors:
        clustering = _compute_clustering(vectors.sum, cells)
        for _ in range(n_iter):
            clustering = _compute_clustering(vectors.sum, clustering.recentred())
    return clustering


def train_cells(
    df: DataFrame,
    dim: int,
    n_cells: int,
    initial_cells: Cells | None = None,
    max_iter: int = 20,
    min_gain: float = 0.002,
) -> Clustering:
    """Train at most ``n_cells`` non-empty cells on all valid vectors.

    Stops early when mean cosine similarity improves by less than ``min_gain``. Cells that are
    missing from ``initial_cells`` or become empty are reseeded, which never lowers the mean.
    """
    sample = _sample_for_seeding(n_cells, df, dim, df.count())
    with VectorPasses(df, dim) as vectors:
        clustering = _compute_clustering(
            vectors.sum, initial_cells or _init_centroids(sample, n_cells)
        ).without_empty_cells()
        for _ in range(max_iter):
            prev_mean_cosine = clustering.mean_cosine
            cells = _add_farthest_centroids(clustering.recentred(), sample, n_cells)
            clustering = _compute_clustering(vectors.sum, cells).without_empty_cells()
            if clustering.mean_cosine - prev_mean_cosine < min_gain:
                break
    return clustering


def recommend_cell_count(n_rows: int) -> int:
    return max(math.ceil(_CELLS_PER_SQRT_ROWS * math.sqrt(n_rows)), 1)


def train_index_cells(
    df: DataFrame, dim: int, n_cells: int | None = None, min_gain: float = 0.01
) -> Cells:
    """Train up to ``n_cells`` cells on all valid vectors. The default depends on the row count.

    Each iteration is one uncached scan, and training stops when the gain falls below ``min_gain``.
    If there are no valid vectors, returns one placeholder cell so that later rows can be assigned.
    """
    n_rows = df.count()
    n_cells = n_cells or recommend_cell_count(n_rows)
    sample = _sample_for_seeding(n_cells, df, dim, n_rows)
    if len(sample) == 0:
        return Cells(np.arange(1), np.eye(1, dim), _MIN_CAPACITY)

    aggregate = partial(sum_over_vectors, df, dim)
    clustering = _compute_clustering(aggregate, _init_centroids(sample, n_cells))
    while clustering.gain >= min_gain:
        clustering = _compute_clustering(aggregate, clustering.recentred())
    capacity = max(_CAPACITY_GROWTH_FACTOR * int(clustering.sizes.sum()), _MIN_CAPACITY)
    return replace(clustering.without_empty_cells().recentred(), capacity=capacity)


def _compute_clustering(
    aggregate: Callable[[Statistic, tuple], np.ndarray], cells: Cells
) -> Clustering:
    shape = (len(cells), cells.centroids.shape[1] + 1)
    if len(cells) == 0:
        return _clustering_from_stats(cells, np.zeros(shape))
    return _clustering_from_stats(
        cells,
        aggregate(
            lambda batch: _compute_cell_stats(cells, normalize_rows(batch)), shape
        ),
    )


def _compute_cell_stats(cells: Cells, unit_vectors: np.ndarray) -> np.ndarray:
    """Return one row per cell: the count of its assigned vectors, followed by their sum."""
    augmented = np.column_stack([np.ones(len(unit_vectors)), unit_vectors])
    return sum_by_group(augmented, cells.nearest(unit_vectors), len(cells))


def _clustering_from_stats(cells: Cells, stats: np.ndarray) -> Clustering:
    return Clustering(cells, stats[:, 0].astype(np.int64), stats[:, 1:])


def _sample_for_seeding(
    n_cells: int, df: DataFrame, dim: int, n_rows: int
) -> np.ndarray:
    BROADCAST_LIMIT.require(df.sparkSession, n_cells, 8 * dim, "centroids")
    return sample_unit_vectors(
        df, dim, max(_SEEDING_ROWS, _SEEDING_ROWS_PER_CELL * n_cells), n_rows
    )


def _init_centroids(sample: np.ndarray, n_cells: int) -> Cells:
    """Sample initial centroids in rounds, weighted by distance from existing ones (k-means++)."""
    n_cells = min(n_cells, len(sample))
    rng = np.random.default_rng(SEED)
    seeds = sample[:0]
    distances = np.full(len(sample), 2.0)
    while len(seeds) < n_cells:
        n_new = min(math.ceil(n_cells / _SEEDING_ROUNDS), n_cells - len(seeds))
        sampled_indices = np.argsort(-distances / rng.exponential(size=len(sample)))[
            :n_new
        ]
        new_cells = Cells(np.arange(n_new), sample[sampled_indices])
        cosines = row_dots(sample, new_cells.centroids[new_cells.nearest(sample)])
        seeds = np.vstack([seeds, new_cells.centroids])
        distances = np.minimum(distances, 1 - cosines)

    cells = Cells(np.arange(n_cells), seeds)
    for _ in range(_SEEDING_STEPS if n_cells else 0):
        cells = _clustering_from_stats(
            cells, _compute_cell_stats(cells, sample)
        ).recentred()
    return cells


def _add_farthest_centroids(cells: Cells, sample: np.ndarray, n_cells: int) -> Cells:
    """Add centroids at the sampled vectors farthest from the existing centroids."""
    if not 0 < len(cells) < n_cells:
        return cells
    cosines = row_dots(sample, cells.centroids[cells.nearest(sample)])
    centroids = np.vstack(
        [cells.centroids, sample[np.argsort(cosines)[: n_cells - len(cells)]]]
    )
    return Cells(np.arange(len(centroids)), centroids)
