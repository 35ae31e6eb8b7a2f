"""The embedding model interface and a lightweight local implementation."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
from numpy.typing import ArrayLike

from passagemill.models.words import hashed_words


class Embedder(Protocol):
    """A batch embedding model.

    It is pickled into each task, so it should load weights or connect lazily. ``name`` is stored
    with the vectors to identify the model that produced them. Each call receives at most
    ``batch_size`` texts.
    """

    name: str
    dim: int
    batch_size: int

    def embed_documents(self, texts: list[str]) -> ArrayLike:
        """Return one ``dim``-dimensional vector per passage, in input order."""

    def embed_queries(self, texts: list[str]) -> ArrayLike:
        """Return one ``dim``-dimensional vector per question, in input order."""


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing of words (Weinberger et al., 2009).

    Each word adds 1 or -1 to one component. This captures word overlap rather than semantics, but
    it is deterministic and exact in float32, which makes it useful for testing pipelines.
    """

    dim: int = 64
    batch_size: int = 10_000
    name: str = "word-hashing"

    def embed_documents(self, texts: list[str]) -> np.ndarray:
        words = hashed_words(texts)
        quotient, component = np.divmod(words.hash, self.dim)
        signs = 1.0 - 2.0 * (quotient & 1)
        sums = np.bincount(
            words.text_no * self.dim + component, signs, len(texts) * self.dim
        )
        return sums.reshape(len(texts), self.dim)

    def embed_queries(self, texts: list[str]) -> np.ndarray:
        return self.embed_documents(texts)
