"""Inspecting, comparing and compressing the stored vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.functions import vectors
from passagemill.jobs.embedding import TRIAL_COMPONENTS
from passagemill.jobs.indexing import quarantine_invalid
from passagemill.operators import compression, inference, projection, vector_checks
from passagemill.operators.search import filter_valid_vectors
from passagemill.sources.storage import join_path, save_and_reload, scratch_path
from passagemill.sources.tables import STORED_DIM, read_table

REDUCED_DIM = 16
CODE_BYTES = 16


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a truncated preview of each snapshot's first rows for manual inspection."""
    return vector_checks.preview(read_table(spark, data_dir, "chunk_vectors"))


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stored rows to the snapshot schema: non-null text and float32 vectors."""
    return inference.enforce_schema(read_table(spark, data_dir, "chunk_vectors"))


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vector's validation status and quarantine rows that cannot be indexed."""
    chunks = read_table(spark, data_dir, "chunk_vectors")
    with_status = quarantine_invalid(
        chunks, STORED_DIM, scratch_path(spark, "quarantine")
    )
    return with_status.select("chunk_id", "exec_date", "status", "n_dims", "norm")


def vector_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading components of each valid vector."""
    return _select_per_vector(
        spark,
        data_dir,
        head=vectors.truncate_vector(F.col("embedding"), TRIAL_COMPONENTS),
    )


def vector_quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize valid vectors to five decimals using the index's rounding and round-to-nearest."""
    vector = F.col("embedding")
    return _select_per_vector(
        spark,
        data_dir,
        em=vectors.quantize(vector),
        em_nearest=vectors.quantize(vector, "nearest"),
    )


def vector_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2 norm of each valid vector."""
    return _select_per_vector(spark, data_dir, norm=vectors.norm(F.col("embedding")))


def vector_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dot product of each valid vector with its quantized form."""
    vector = F.col("embedding")
    return _select_per_vector(
        spark, data_dir, dot=vectors.dot(vector, vectors.quantize(vector))
    )


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's cosine similarity to its quantized form; null if that is zero."""
    vector_pairs = _select_per_vector(
        spark, data_dir, raw=F.col("embedding"), em=vectors.quantize(F.col("embedding"))
    )
    return vector_pairs.select(
        "chunk_id", vectors.cosine(F.col("raw"), F.col("em")).alias("cosine")
    )


def quantization_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error and bias of the index's quantization with round-to-nearest per snapshot."""
    return vector_checks.measure_quantization(
        read_table(spark, data_dir, "chunk_vectors"), STORED_DIM
    )


def vector_to_chunk_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct vector to its highest chunk ID."""
    return vector_checks.build_reverse_map(read_table(spark, data_dir, "chunk_vectors"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each snapshot against the previous one, showing how much an append would duplicate."""
    return vector_checks.diff_snapshots(read_table(spark, data_dir, "chunk_vectors"))


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each text's embedding drift between snapshots to detect silent model changes."""
    return vector_checks.measure_drift(
        read_table(spark, data_dir, "chunk_vectors"), STORED_DIM
    )


def reduce_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a projection, then use it to reduce the valid vectors' dimensions."""
    chunks = read_table(spark, data_dir, "chunk_vectors")
    path = scratch_path(spark, "projection")
    fitted_projection = projection.fit_projection(chunks, STORED_DIM, REDUCED_DIM)
    projection.save_projection(spark, path, fitted_projection)
    loaded_projection = projection.load_projection(spark, path)
    return projection.project(chunks, loaded_projection).select("chunk_id", "reduced")


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a codebook, store a 16-byte code per valid vector, and reconstruct the vectors."""
    chunks = read_table(spark, data_dir, "chunk_vectors")
    root = scratch_path(spark, "codes")
    codebook = compression.train_codebook(chunks, STORED_DIM, CODE_BYTES)
    compression.save_codebook(spark, join_path(root, "codebook.parquet"), codebook)
    codes = compression.compress(chunks, codebook).select("chunk_id", "code")
    return compression.decompress(
        save_and_reload(codes, join_path(root, "codes")),
        compression.load_codebook(spark, join_path(root, "codebook.parquet")),
    )


def _select_per_vector(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    chunks = filter_valid_vectors(
        read_table(spark, data_dir, "chunk_vectors"), STORED_DIM
    )
    return chunks.select(
        "chunk_id", *(column.alias(name) for name, column in columns.items())
    )
