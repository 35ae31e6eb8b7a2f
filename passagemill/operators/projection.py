"""Principal component analysis (PCA) for reducing vectors to an index's dimension limit."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.functions.matrices import to_matrix, to_vectors
from passagemill.operators.search import filter_valid_vectors
from passagemill.operators.training import sum_over_vectors
from passagemill.sources.storage import read_model_table, write_model_table


@dataclass(frozen=True, eq=False)
class Projection:
    """A PCA model: the mean vector and a matrix with orthonormal components as its columns."""

    mean: np.ndarray
    directions: np.ndarray


def fit_projection(df: DataFrame, dim: int, n_components: int) -> Projection:
    """Compute the exact top ``n_components`` principal components in one pass over valid rows."""
    if not 0 < n_components <= dim:
        raise ValueError(f"width must lie between 1 and {dim}, not {n_components}")
    # Compute moments about one of the vectors to avoid losing precision to a large common offset.
    first_row = filter_valid_vectors(df, dim).select("embedding").first()
    origin = np.array(first_row.embedding) if first_row else np.zeros(dim)

    def compute_moments(vectors: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(vectors)), vectors - origin])
        return augmented.T @ augmented

    sums = sum_over_vectors(df, dim, compute_moments, (dim + 1, dim + 1))
    means = sums / max(sums[0, 0], 1)
    offset = means[0, 1:]
    axes = np.linalg.eigh(means[1:, 1:] - np.outer(offset, offset)).eigenvectors[
        :, ::-1
    ][:, :n_components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(n_components)])
    return Projection(origin + offset, axes * signs)


def project(df: DataFrame, projection: Projection) -> DataFrame:
    """Keep chunks or questions with a valid embedding and add its projection as ``reduced``."""

    @F.arrow_udf("array<double>")
    def reduce(vectors: pa.Array) -> pa.Array:
        # Unlike matmul, einsum gives bit-identical results for equal vectors in any batch.
        centred = to_matrix(vectors) - projection.mean
        return to_vectors(
            np.einsum("ij,kj->ik", centred, projection.directions.T.copy())
        )

    valid_df = filter_valid_vectors(df, len(projection.mean))
    return valid_df.withColumn("reduced", reduce.asNondeterministic()("embedding"))


def save_projection(spark: SparkSession, path: str, projection: Projection) -> None:
    """Write a projection to a Parquet file with one row per input dimension."""
    table = pa.table(
        {"mean": projection.mean, "weights": to_vectors(projection.directions)}
    )
    write_model_table(spark, path, table)


def load_projection(spark: SparkSession, path: str) -> Projection:
    table = read_model_table(spark, path)
    return Projection(table["mean"].to_numpy(), to_matrix(table["weights"]))
