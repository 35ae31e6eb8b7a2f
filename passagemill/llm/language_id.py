"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random sign vector. A trigram vector binds (multiplies) its three letter
vectors, each rotated according to its position. A text's profile bundles (sums) its trigram
vectors, and a language's prototype bundles the profiles of all its texts. All sums are integers, so
the model does not depend on how rows are partitioned.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagemill.llm.arrays import (
    SEED_STEP,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_runs,
    to_strings,
)
from passagemill.llm.rows import text
from passagemill.llm.tasks import split_batch, with_arrow_columns
from passagemill.session import limit_arrow_batch_size
from passagemill.settings import BROADCAST_LIMIT
from passagemill.sources.storage import materialize_with_metrics

UNDETERMINED = "und"

_SEPARATOR = ord(" ")
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in alphabetical order, and a unit-length prototype for each."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_id_model(labelled: DataFrame, dim: int = 2048) -> LanguageModel:
    """Train one prototype per ``lang`` by summing the profile of each full ``text``.

    Rows with a null label or no letters are ignored, and duplicate rows count each time. Each task
    pre-aggregates its rows and emits one vector per language.
    """
    if dim < 192 or dim % 64:
        raise ValueError("dim must be a multiple of 64, and at least 192")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(dim, np.int64))
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            labels = pc.dictionary_encode(chunk["lang"])
            profiles = compute_trigram_profiles(
                chunk["text"], dim, labels.indices.to_numpy()
            )
            for lang, vector in zip(labels.dictionary.to_pylist(), profiles):
                totals[lang] += vector.astype(np.int64)
        for lang, total in totals.items():
            if total.any():
                yield pa.record_batch({"lang": [lang], "vector": [total]})

    limit_arrow_batch_size(labelled.sparkSession)
    examples = labelled.select(F.col("lang").cast("string"), text()).filter(
        "lang IS NOT NULL"
    )
    sums, n_sums = materialize_with_metrics(
        examples.mapInArrow(sum_profiles, "lang string, vector array<bigint>")
        .select("lang", F.posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
    )
    BROADCAST_LIMIT.require(labelled.sparkSession, n_sums // dim, 32 * dim, "languages")
    table = sums.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
    prototypes = table["value"].to_numpy().reshape(-1, dim)
    return LanguageModel(
        pc.unique(table["lang"]).to_pylist(), _l2_normalize(prototypes)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the nearest language, and ``score``, its cosine similarity clipped at 0.

    Only ``text`` is read, and it is not truncated. The result is `UNDETERMINED` with a score of 0
    if the text is null or has no letters, or if the model is empty. Ties are broken alphabetically.
    Each row is processed independently, and existing columns with the output names are overwritten.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)

    def predict(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        n_languages, dim = broadcast_prototypes.value.shape
        if not n_languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        vectors = _l2_normalize(compute_trigram_profiles(texts, dim))
        similarities = (vectors @ broadcast_prototypes.value.T).round(9)
        best_indices = np.where(
            vectors.any(axis=1), similarities.argmax(axis=1), n_languages
        )
        return [labels.take(best_indices), similarities.max(axis=1).clip(0, 1)]

    return with_arrow_columns(
        docs, predict, [text()], "lang_pred string, score double", max_rows=128
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.08,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with a score of at least ``min_score``.

    Columns are unchanged, and ``languages`` defaults to all languages in the model. Unrelated
    profiles have a cosine similarity of about ``1 / sqrt(dim)``, and the default ``min_score`` is
    3.6 times that: it rejects text that resembles no trained language but keeps short texts.
    """
    predictions = identify_language(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_target_language = F.col("lang_pred").isin(
        model.languages if languages is None else list(languages)
    )
    return predictions.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select("row.*")


def compute_trigram_profiles(
    texts: pa.Array, dim: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Compute each text's profile, or the sum per group if ``groups`` gives zero-based group ids.

    Each trigram is weighted by the bit length of its count, so a repeated line cannot dominate.
    """
    groups = np.arange(len(texts)) if groups is None else groups
    alphabet, trigrams, text_indices, counts = _count_trigrams(texts)
    letter_bits = letter_vectors(alphabet, dim)
    rotated = [np.roll(letter_bits, shift, axis=1) for shift in (2, 1, 0)]
    weights = np.frexp(counts)[1].astype(np.float32)
    starts, lengths = find_runs(trigrams)

    profiles = np.zeros((groups.max() + 1, dim), np.float32)
    for offset in range(0, len(starts), _TRIGRAM_BATCH_SIZE):
        batch = slice(offset, offset + _TRIGRAM_BATCH_SIZE)
        first, second, third = np.unravel_index(
            trigrams[starts[batch]], (len(alphabet),) * 3
        )
        trigram_bits = rotated[0][first] ^ rotated[1][second] ^ rotated[2][third]
        signs = (
            1 - 2 * np.unpackbits(trigram_bits.view(np.uint8), axis=1).view(np.int8)
        ).astype("f4")

        columns = offsets_to_parent_indices(lengths_to_offsets(lengths[batch]))
        entries = slice(starts[offset], starts[offset] + len(columns))
        weight_matrix = np.zeros((len(profiles), len(signs)), np.float32)
        np.add.at(
            weight_matrix.ravel(),
            groups[text_indices[entries]] * len(signs) + columns,
            weights[entries],
        )
        profiles += weight_matrix @ signs
    return profiles


def letter_vectors(code_points: np.ndarray, dim: int) -> np.ndarray:
    """Generate ``dim`` random bits per letter. A set bit encodes -1, so XOR multiplies signs."""
    seeds = code_points.astype(np.uint64)[:, None] << 32 | np.arange(
        dim // 64, dtype=np.uint64
    )
    return mix64(seeds * SEED_STEP)


def _count_trigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's alphabet and parallel arrays of trigrams, text indices and counts.

    The parallel arrays are sorted by trigram. Letters are lower-cased and all other characters
    become separators. A trigram may begin or end with a separator.
    """
    padded = [f" {value} " for value in to_strings(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    symbol_lookup = np.bincount(code_points)
    present = np.flatnonzero(symbol_lookup)
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else _SEPARATOR
        for char in map(chr, present)
    ]
    alphabet, symbol_lookup[present] = np.unique(normalized, return_inverse=True)

    symbols = symbol_lookup[code_points]
    text_bits = len(texts).bit_length()
    keys = (symbols[:-2] * len(alphabet) + symbols[1:-1]) * len(alphabet) + symbols[2:]
    keys <<= text_bits
    keys |= np.repeat(np.arange(len(texts)), list(map(len, padded)))[1:-1]
    keys = np.sort(keys[symbols[1:-1] != symbol_lookup[_SEPARATOR]])
    starts, counts = find_runs(keys)
    return (
        alphabet,
        keys[starts] >> text_bits,
        keys[starts] & (1 << text_bits) - 1,
        counts,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length. Zero vectors are left unchanged."""
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
