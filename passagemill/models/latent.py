"""An embedding model learned from a corpus: latent semantic analysis (Deerwester et al., 1990)."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from passagemill.functions.matrices import normalize_rows
from passagemill.models.words import hashed_words

_TEXTS_PER_BLOCK = 32

# Word counting allocates several values per occurrence, so tokenize in batches to bound memory.
TEXT_BATCH_SIZE = 64 * _TEXTS_PER_BLOCK


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A vocabulary hashed into ``n_features`` buckets, so it supports any number of distinct words.

    ``hashes`` holds the features seen in training, in ascending order, and ``rarity`` holds their
    inverse document frequencies.
    """

    hashes: np.ndarray
    rarity: np.ndarray
    n_features: int

    def weigh(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the TF-IDF matrix of the texts in small blocks of L2-normalized rows.

        Each block holds the vocabulary indices its texts use and a dense matrix over only those
        columns. Blocks are small enough for dense multiplication to outperform sparse arithmetic.
        """
        for start in range(0, len(texts), TEXT_BATCH_SIZE):
            yield from self._blocks(texts[start : start + TEXT_BATCH_SIZE])

    def _blocks(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        text_idx, word_hash, counts = word_counts(texts, self.n_features)
        word_idx = np.searchsorted(self.hashes, word_hash)
        in_vocab = np.append(self.hashes, -1)[word_idx] == word_hash
        text_idx = text_idx[in_vocab]
        word_idx = word_idx[in_vocab]
        weight = (1 + np.log(counts[in_vocab])) * self.rarity[word_idx]
        weight /= np.sqrt(np.bincount(text_idx, weight * weight))[text_idx]
        for start in range(0, len(texts), _TEXTS_PER_BLOCK):
            end = min(start + _TEXTS_PER_BLOCK, len(texts))
            span = slice(*np.searchsorted(text_idx, [start, end]))
            words, columns = np.unique(word_idx[span], return_inverse=True)
            block = np.zeros((end - start, len(words)), np.float32)
            block[text_idx[span] - start, columns] = weight[span]
            yield words, block


@dataclass(frozen=True, eq=False)
class LatentEmbedder:
    """Sums learned word vectors, so texts on the same topic are similar even with no shared words.

    A text with no in-vocabulary words maps to the zero vector; all other vectors have unit length.
    """

    vocabulary: Vocabulary
    word_vectors: np.ndarray
    batch_size: int = 2048

    @property
    def dim(self) -> int:
        return self.word_vectors.shape[1]

    @property
    def name(self) -> str:
        """A name derived from the weights, since vectors are not comparable across training runs."""
        return f"latent-{hashlib.sha256(self.word_vectors.tobytes()).hexdigest()[:12]}"

    def embed_documents(self, texts: list[str]) -> np.ndarray:
        blocks = self.vocabulary.weigh(texts)
        return normalize_rows(
            np.vstack([block @ self.word_vectors[words] for words, block in blocks])
        )

    def embed_queries(self, texts: list[str]) -> np.ndarray:
        return self.embed_documents(texts)


def word_counts(
    texts: list[str], n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed term frequencies as parallel arrays of text index, feature and count."""
    words = hashed_words(texts)
    pairs, counts = np.unique(
        words.text_no << 32 | words.hash % n_features, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
