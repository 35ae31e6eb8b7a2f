"""Train an embedding model on the corpus, for clusters without a model server."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.functions.matrices import (
    rebatch,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from passagemill.models.latent import (
    TEXT_BATCH_SIZE,
    LatentEmbedder,
    Vocabulary,
    word_counts,
)
from passagemill.operators.partitioning import ensure_parallelism
from passagemill.operators.training import SEED, sum_over_batches
from passagemill.settings import BROADCAST_LIMIT
from passagemill.sources.storage import materialize, read_model_table, write_model_table

_OVERSAMPLING_DIMS = 16

# Scale of the random noise added to each word vector. It keeps words that belong to no topic
# searchable, and is small enough not to distort the others.
_FEATURE_NOISE_SCALE = 1e-4


def train_embedder(
    chunks: DataFrame, dim: int = 64, passes: int = 3, n_features: int = 1 << 17
) -> LatentEmbedder:
    """Train word vectors on the distinct ``chunk`` texts, so duplicates carry no extra weight.

    The vectors are the leading singular vectors of the TF-IDF matrix, found by subspace iteration
    (Halko, Martinsson and Tropp, 2011). The matrix is never materialized: in each pass, every task
    multiplies its own rows. Feature hashing into ``n_features`` buckets bounds the model size
    without dropping any words.
    """
    if passes < 1:
        raise ValueError("training takes at least one pass")
    spark = chunks.sparkSession
    subspace_dim = dim + _OVERSAMPLING_DIMS
    BROADCAST_LIMIT.require(spark, n_features, 8 * subspace_dim, "word features")
    texts = ensure_parallelism(materialize(chunks.select("chunk").distinct()))
    vocabulary = _build_vocabulary(texts, n_features)
    n_words = len(vocabulary.hashes)
    rng = np.random.default_rng(SEED)
    word_vectors = _FEATURE_NOISE_SCALE * normalize_rows(
        rng.normal(size=(n_words, dim))
    ).astype(np.float32)
    if n_words:
        sketch = rng.normal(size=(n_words, min(subspace_dim, n_words)))
        for _ in range(passes):
            basis = np.linalg.qr(sketch).Q.astype(np.float32)
            sketch = _multiply_by_gram_matrix(texts, vocabulary, basis)
        top_components = np.linalg.svd(sketch, full_matrices=False).U[:, :dim]
        word_vectors[:, : top_components.shape[1]] += top_components
    return LatentEmbedder(vocabulary, word_vectors)


def save_embedder(spark: SparkSession, path: str, model: LatentEmbedder) -> None:
    """Write a model to a Parquet file with one row per word feature."""
    table = pa.table(
        {
            "word_hash": model.vocabulary.hashes,
            "rarity": model.vocabulary.rarity,
            "vector": to_vectors(model.word_vectors),
        },
        metadata={
            "dim": str(model.dim),
            "n_features": str(model.vocabulary.n_features),
        },
    )
    write_model_table(spark, path, table)


def load_embedder(spark: SparkSession, path: str) -> LatentEmbedder:
    table = read_model_table(spark, path)
    dim, n_features = (
        int(table.schema.metadata[name]) for name in (b"dim", b"n_features")
    )
    empty = np.zeros((0, dim), np.float32)
    vocabulary = Vocabulary(
        table["word_hash"].to_numpy(), table["rarity"].to_numpy(), n_features
    )
    return LatentEmbedder(
        vocabulary, to_matrix(table["vector"]) if table.num_rows else empty
    )


def _build_vocabulary(texts: DataFrame, n_features: int) -> Vocabulary:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, TEXT_BATCH_SIZE):
            _, hashes, _ = word_counts(batch["chunk"].to_pylist(), n_features)
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["hash", "n_texts"]
            )

    doc_freqs = (
        texts.mapInArrow(count_doc_freqs, "hash bigint, n_texts bigint")
        .groupBy("hash")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
        .sort_by("hash")
    )
    idf = np.log((1 + texts.count()) / doc_freqs["n_texts"].to_numpy())
    return Vocabulary(doc_freqs["hash"].to_numpy(), idf, n_features)


def _multiply_by_gram_matrix(
    texts: DataFrame, vocabulary: Vocabulary, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ (A @ basis)``, where ``A`` is the TF-IDF matrix."""

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        product = np.zeros_like(basis)
        for word_indices, block in vocabulary.weigh(batch["chunk"].to_pylist()):
            product[word_indices] += block.T @ (block @ basis[word_indices])
        return product

    return sum_over_batches(texts, multiply_batch, basis.shape)
