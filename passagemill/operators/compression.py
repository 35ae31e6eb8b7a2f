"""Compress vectors to byte codes with product quantization (Jégou, Douze and Schmid, 2011).

Each unit vector is split into blocks (subvectors) of consecutive components, and each block is
encoded as the index of the nearest of 256 learned codewords. A codebook is an array indexed by
block, codeword and component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.functions.matrices import (
    sum_by_group,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from passagemill.operators.search import filter_valid_vectors
from passagemill.operators.training import SEED, VectorPasses, sample_unit_vectors
from passagemill.sources.storage import read_model_table, write_model_table

N_CODEWORDS = 256

_SEEDING_ROWS = 16 * N_CODEWORDS
_SEEDING_STEPS = 5
_BATCH_ROWS = 512

# Rounding to this grid makes distances between blocks of unit vectors exact in float32, so a
# vector gets the same code regardless of batching.
_GRID_STEP = 2.0**-11


def train_codebook(
    df: DataFrame, dim: int, n_blocks: int, n_iter: int = 2
) -> np.ndarray:
    """Initialize a codebook from a sample, then refine it with k-means over all valid vectors."""
    if n_blocks < 1 or dim % n_blocks:
        raise ValueError(f"{dim} components do not split into {n_blocks} equal blocks")
    sample = sample_unit_vectors(df, dim, _SEEDING_ROWS, df.count())
    unique_vectors = np.random.default_rng(SEED).permutation(np.unique(sample, axis=0))
    codebook = _quantize_codebook(
        _blocks(np.resize(unique_vectors, (N_CODEWORDS, dim)), n_blocks)
    )
    if len(sample) == 0:
        return codebook
    for _ in range(_SEEDING_STEPS):
        codebook = _update_codewords(
            codebook, _compute_codeword_stats(codebook, sample)
        )
    with VectorPasses(df, dim) as vectors:
        for _ in range(n_iter):
            codebook = _run_kmeans_step(vectors, codebook)
    return codebook


def compress(df: DataFrame, codebook: np.ndarray) -> DataFrame:
    """Filter to valid vectors and add ``code``, one codeword index (0-255) per block."""
    n_blocks, _, block_dim = codebook.shape

    @F.arrow_udf("array<int>")
    def encode(vectors: pa.Array) -> pa.Array:
        blocks = _blocks(normalize_rows(to_matrix(vectors)), n_blocks)
        return to_vectors(_nearest_codewords(codebook, blocks).T)

    valid_df = filter_valid_vectors(df, n_blocks * block_dim)
    return valid_df.withColumn("code", encode.asNondeterministic()("embedding"))


def decompress(codes: DataFrame, codebook: np.ndarray) -> DataFrame:
    """Add ``decoded``, the approximately unit-length vector reconstructed from ``code``."""

    @F.arrow_udf("array<float>")
    def decode(indices: pa.Array) -> pa.Array:
        blocks = codebook[np.arange(len(codebook)), to_matrix(indices)]
        return to_vectors(blocks.reshape(len(indices), -1))

    return codes.withColumn("decoded", decode("code"))


def save_codebook(spark: SparkSession, path: str, codebook: np.ndarray) -> None:
    """Write a codebook to a Parquet file with one row per block and codeword."""
    block_no, code = np.indices(codebook.shape[:2], np.int32).reshape(2, -1)
    values = to_vectors(codebook.reshape(-1, codebook.shape[2]))
    write_model_table(
        spark, path, pa.table({"block_no": block_no, "code": code, "values": values})
    )


def load_codebook(spark: SparkSession, path: str) -> np.ndarray:
    values = to_matrix(read_model_table(spark, path)["values"])
    return values.reshape(-1, N_CODEWORDS, values.shape[1])


def _run_kmeans_step(vectors: VectorPasses, codebook: np.ndarray) -> np.ndarray:
    shape = (*codebook.shape[:2], codebook.shape[2] + 1)
    return _update_codewords(
        codebook,
        vectors.sum(
            lambda batch: _compute_codeword_stats(codebook, normalize_rows(batch)),
            shape,
        ),
    )


def _blocks(unit_vectors: np.ndarray, n_blocks: int) -> np.ndarray:
    """Round vectors to the grid and split them into an array indexed by (block, row, component)."""
    shape = (len(unit_vectors), n_blocks, unit_vectors.shape[1] // n_blocks)
    return np.ascontiguousarray(
        _round_to_grid(unit_vectors).reshape(shape).transpose(1, 0, 2)
    )


def _nearest_codewords(codebook: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    codes = np.empty(blocks.shape[:2], np.int32)
    for block_no, (codewords, subvectors) in enumerate(zip(codebook, blocks)):
        half_squared_norms = np.square(codewords).sum(axis=1) / 2
        for start in range(0, len(subvectors), _BATCH_ROWS):
            scores = subvectors[start : start + _BATCH_ROWS] @ codewords.T
            scores -= half_squared_norms
            codes[block_no, start : start + _BATCH_ROWS] = scores.argmax(axis=1)
    return codes


def _compute_codeword_stats(
    codebook: np.ndarray, unit_vectors: np.ndarray
) -> np.ndarray:
    """Return the count of blocks assigned to each codeword, followed by their sum."""
    blocks = _blocks(unit_vectors, len(codebook))
    augmented = np.concatenate([np.ones((*blocks.shape[:2], 1)), blocks], axis=2)
    codes = _nearest_codewords(codebook, blocks)
    return np.stack(
        [sum_by_group(*pair, N_CODEWORDS) for pair in zip(augmented, codes)]
    )


def _update_codewords(codebook: np.ndarray, stats: np.ndarray) -> np.ndarray:
    counts, sums = stats[..., :1], stats[..., 1:]
    return _quantize_codebook(np.where(counts > 0, sums / counts.clip(1), codebook))


def _quantize_codebook(codebook: np.ndarray) -> np.ndarray:
    """Round codewords to nonzero grid points, so that no decoded vector has zero norm."""
    quantized = _round_to_grid(codebook)
    quantized[~quantized.any(axis=2), 0] = _GRID_STEP
    return quantized


def _round_to_grid(values: np.ndarray) -> np.ndarray:
    return (np.rint(values / _GRID_STEP) * _GRID_STEP).astype(np.float32)
