"""Inverted file (IVF) index cells: the Voronoi regions of a bounded set of centroids."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagemill.functions.matrices import (
    row_dots,
    row_slices,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from passagemill.functions.scoring import SCORE_DECIMALS
from passagemill.functions.vectors import is_usable
from passagemill.settings import BROADCAST_LIMIT

# Well above the rounding error of a cosine or an angle, so pruning never drops a tie.
_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class Cells:
    """Unit-length centroids, sorted by ascending id.

    ``capacity`` is the number of entries at which an index retrains its centroids.
    """

    ids: np.ndarray
    centroids: np.ndarray
    capacity: float = math.inf

    def __len__(self) -> int:
        return len(self.ids)

    def subset(self, mask: np.ndarray) -> "Cells":
        return Cells(self.ids[mask], self.centroids[mask], self.capacity)

    def cosines(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the rounded cosine similarity of each unit vector to each centroid."""
        return (unit_vectors @ self.centroids.T).round(SCORE_DECIMALS)

    def nearest(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of each unit vector's nearest centroid, breaking ties by lowest id."""
        spans = row_slices(len(unit_vectors), len(self))
        return np.concatenate(
            [self.cosines(unit_vectors[span]).argmax(axis=1) for span in spans]
        )


def collect_cells(centroids: DataFrame, dim: int) -> Cells:
    """Collect the valid ``cell_id`` and ``centroid`` rows to the driver as `Cells`."""
    limit = BROADCAST_LIMIT.rows(centroids.sparkSession, 8 * dim)
    valid_centroids = centroids.filter(is_usable(F.col("centroid"), dim)).select(
        "cell_id", "centroid"
    )
    table = valid_centroids.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(
            f"every task holds all centroids, and {BROADCAST_LIMIT.name} allows {limit}"
        )
    return cells_from_arrow(table, dim)


def cells_from_arrow(table: pa.Table, dim: int, capacity: float = math.inf) -> Cells:
    table = table.sort_by("cell_id")
    centroids = (
        normalize_rows(to_matrix(table["centroid"]))
        if table.num_rows
        else np.empty((0, dim))
    )
    return Cells(table["cell_id"].to_numpy().astype(np.int64), centroids, capacity)


def cells_to_arrow(cells: Cells) -> pa.Table:
    return pa.table({"cell_id": cells.ids, "centroid": to_vectors(cells.centroids)})


def assign_cells(
    rows: DataFrame, cells: Cells, vector: str | Column = "embedding"
) -> DataFrame:
    """Add the nearest ``cell_id`` for each valid ``vector`` and its ``cell_cosine`` to that centroid.

    Both are null for a null vector. If there are no cells, the result is empty.
    """

    @F.arrow_udf("cell_id bigint, cell_cosine double")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        ids = np.zeros(len(vectors), np.int64)
        cosines = np.zeros(len(vectors))
        if len(non_null_idx := np.flatnonzero(vectors.is_valid())):
            unit_vectors = normalize_rows(to_matrix(vectors.drop_null()))
            nearest_idx = cells.nearest(unit_vectors)
            ids[non_null_idx] = cells.ids[nearest_idx]
            cosines[non_null_idx] = row_dots(unit_vectors, cells.centroids[nearest_idx])
        names = ["cell_id", "cell_cosine"]
        return pa.StructArray.from_arrays([ids, cosines], names, mask=vectors.is_null())

    assigned = rows.withColumn("_place", find_nearest_cell.asNondeterministic()(vector))
    assigned = assigned.select(*rows.columns, "_place.*")
    return assigned if len(cells) else assigned.limit(0)


def compute_cell_stats(
    entries: DataFrame, previous_stats: pa.Table | None = None
) -> pa.Table:
    """Compute ``n_rows`` and ``min_cosine`` per non-empty cell, merged with any ``previous_stats``."""
    agg_exprs = F.count("*").alias("n_rows"), F.min("cell_cosine").alias("min_cosine")
    stats = entries.groupBy("cell_id").agg(*agg_exprs).toArrow()
    if previous_stats is None:
        return stats
    grouped = pa.concat_tables(
        [previous_stats, stats], promote_options="default"
    ).group_by("cell_id")
    merged = grouped.aggregate([("n_rows", "sum"), ("min_cosine", "min")])
    return merged.rename_columns(
        {"n_rows_sum": "n_rows", "min_cosine_min": "min_cosine"}
    )


def probe_cells(questions: DataFrame, cells: Cells, n_probes: int) -> DataFrame:
    """Add a ``cell_id`` array of each valid question's ``n_probes`` closest cells, nearest first."""
    n_probes = min(n_probes, len(cells))
    if n_probes == 0:
        return questions.withColumn("cell_id", F.array().cast("array<bigint>"))

    def select_cells(unit_vectors: np.ndarray) -> np.ndarray:
        # Pack cosine distance and cell index into one integer key, so only the top cells need sorting.
        distances = np.rint(
            (1 - cells.cosines(unit_vectors)) * 10**SCORE_DECIMALS
        ).astype(np.int64)
        sort_keys = np.partition(
            distances * len(cells) + np.arange(len(cells)), n_probes - 1
        )
        return cells.ids[np.sort(sort_keys[:, :n_probes]) % len(cells)]

    @F.arrow_udf("array<bigint>")
    def find_probe_cells(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(to_matrix(vectors))
        spans = row_slices(len(unit_vectors), len(cells))
        return to_vectors(
            np.vstack([select_cells(unit_vectors[span]) for span in spans])
        )

    return questions.withColumn(
        "cell_id", find_probe_cells.asNondeterministic()("embedding")
    )


def probe_additional_cells(
    questions: DataFrame,
    cells: Cells,
    min_cosines: np.ndarray,
    min_score: Column,
    reach: float,
) -> DataFrame:
    """Replace ``cell_id`` from `probe_cells` with the unprobed cells that may meet ``min_score``.

    ``min_score`` defines an angular search radius around the question. A cell is pruned if its own
    radius (from ``min_cosines``) does not overlap that range, or if its boundary with the question's
    nearest cell lies outside it. Both tests are exact when ``reach`` is 1. In high dimensions,
    neighbours rarely lie directly across a boundary, so an approximate search can scale the radius
    of the boundary test down by ``reach``.
    """
    radii = _angles(min_cosines)

    def select_cells(
        unit_vectors: np.ndarray, probed_idx: np.ndarray, min_scores: np.ndarray
    ) -> pa.Array:
        cosines = unit_vectors @ cells.centroids.T
        nearest_idx = probed_idx[:, :1]
        centroid_distances = np.sqrt(
            (2 - 2 * cells.centroids[nearest_idx[:, 0]] @ cells.centroids.T).clip(
                _TOLERANCE
            )
        )
        cosine_margins = np.take_along_axis(cosines, nearest_idx, axis=1) - cosines
        boundary_angles = np.arcsin((cosine_margins / centroid_distances).clip(0, 1))
        search_radius = _angles(min_scores - _TOLERANCE)[:, None] + _TOLERANCE
        should_probe = (_angles(cosines) - radii <= search_radius) & (
            boundary_angles <= reach * search_radius
        )
        should_probe[np.isinf(min_scores)] = True
        np.put_along_axis(should_probe, probed_idx, False, axis=1)
        offsets = np.r_[0, should_probe.sum(axis=1).cumsum()].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, cells.ids[should_probe.nonzero()[1]])

    @F.arrow_udf("array<bigint>")
    def find_probe_cells(
        vectors: pa.Array, probed_ids: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        probed_idx = np.searchsorted(cells.ids, to_matrix(probed_ids))
        columns = normalize_rows(to_matrix(vectors)), probed_idx, min_scores.to_numpy()
        spans = row_slices(len(vectors), len(cells))
        return pa.concat_arrays(
            [select_cells(*(column[span] for column in columns)) for span in spans]
        )

    additional_ids = find_probe_cells.asNondeterministic()(
        "embedding", "cell_id", min_score
    )
    return questions.withColumn("cell_id", additional_ids) if len(cells) else questions


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
