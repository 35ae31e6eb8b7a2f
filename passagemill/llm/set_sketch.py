"""Batch computation of shingle sets and their SetSketch registers (Ertl, VLDB 2021)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagemill.llm.arrays import (
    SEED_STEP,
    distinct,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from passagemill.llm.words import NON_SPACE, Words, rolling_hashes

REGISTER_DTYPE = np.dtype("<u2")

# The base and rate are chosen so that 16-bit registers cover cardinalities from 1 to 10^18.
_BASE, _RATE = 1.001, 20.0

_POINTS_PER_STEP = 1 << 16
_MAX_POINTS_PER_ELEMENT = 256
_BISECTIONS = 20


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle, or none if it has no words.
    """
    words = Words(pc.ascii_lower(texts), NON_SPACE)
    word_hashes = words.hashes()
    window_starts, sizes = words.windows(width)
    short_indices = np.flatnonzero((words.counts > 0) & (sizes == 0))
    short_hashes = np.empty(len(short_indices), np.uint64)
    for n_words in distinct(words.counts[short_indices]):
        mask = words.counts[short_indices] == n_words
        word_indices = words.offsets[short_indices[mask], None] + np.arange(n_words)
        short_hashes[mask] = rolling_hashes(word_hashes[word_indices.ravel()], n_words)[
            ::n_words
        ]
    shingles = rolling_hashes(word_hashes, width)[window_starts]
    shingles = np.insert(
        shingles, lengths_to_offsets(sizes)[short_indices], short_hashes
    )
    sizes[short_indices] = 1

    offsets = lengths_to_offsets(sizes)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence[:-1])[offsets],
    )


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per set. A union's sketch is the element-wise maximum.

    Each element seeds an increasing sequence of points with exponential spacings, and each point is
    assigned to a random register. A register stores the truncated logarithm of its smallest point.
    Sampling stops for an element once its points are too large to update any register of its set.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    seeds = elements
    set_ids = offsets_to_parent_indices(offsets)
    last_points = np.zeros(len(elements))
    while len(seeds):
        n_points = min(max(_POINTS_PER_STEP // len(seeds), 1), _MAX_POINTS_PER_ELEMENT)
        states = (
            seeds + np.arange(1, n_points + 1, dtype=np.uint64)[:, None] * SEED_STEP
        )
        bits = mix64(states)
        points = -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        points[0] += last_points
        if n_points > 1:
            np.cumsum(points, axis=0, out=points)
        register_indices = set_ids * n_registers + (
            (bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        seeds = states[-1][active]
        set_ids = set_ids[active]
        last_points = points[-1][active]

    levels = np.floor(1 - np.log(minima / (_RATE * n_registers)) / np.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


class JointLikelihood:
    """The likelihood of a Jaccard similarity, given sketch pairs with known set cardinalities.

    Uses the number of registers that are larger on each side as well as the number that are equal.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ):
        self.counts = [
            op(left, right).sum(axis=1) for op in (np.greater, np.less, np.equal)
        ]
        self.left_share = n_left / (n_left + n_right)
        self.ceiling = np.minimum(n_left, n_right) / np.maximum(n_left, n_right)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        left, right = self.left_share, 1 - self.left_share
        p_greater, p_less = (
            -np.log1p(-excess * (_BASE - 1) / _BASE) / np.log(_BASE)
            for excess in (left - right * similarity, right - left * similarity)
        )
        probs = np.maximum(
            [p_greater, p_less, 1 - p_greater - p_less], np.finfo(float).tiny
        )
        return (self.counts * np.log(probs)).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each pair's similarity.

        Uses bisection on the slope of the concave log-likelihood.
        """
        low = np.zeros_like(self.ceiling)
        high = self.ceiling
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            is_increasing = self.log_at(middle + (high - low) / 1024) > self.log_at(
                middle
            )
            low = np.where(is_increasing, middle, low)
            high = np.where(is_increasing, high, middle)
        return (low + high) / 2
