"""Wu-Manber multi-pattern search (Wu and Manber, 1994), with words as the alphabet."""

import numpy as np
import pyarrow.compute as pc

from passagemill.llm.arrays import concat_ranges
from passagemill.llm.words import Words, rolling_hashes

_MAX_BLOCK_WORDS = 3
_SHIFT_SLOTS_PER_PATTERN = 32
_SCAN_SEGMENT_WORDS = 64


class WuManber:
    """Matches patterns of ``width`` words, each identified by its start offset in ``source``."""

    def __init__(self, source: Words, starts: np.ndarray, width: int):
        self.source = source
        self.firsts = starts
        self.width = width
        self.block = min(_MAX_BLOCK_WORDS, (width + 1) // 2)
        self.last_block = width - self.block

        # Shift table, indexed by the hash of a window's last block. The shift aligns that block with
        # its rightmost occurrence in any pattern, or skips past it if no pattern contains it.
        n_slots = _SHIFT_SLOTS_PER_PATTERN * len(starts) + 1
        max_shift = self.last_block + 1
        self.shifts = np.full(n_slots, max_shift, np.min_scalar_type(max_shift))
        slots = rolling_hashes(source.hashes(), self.block) % n_slots
        for offset in range(max_shift):
            self.shifts[slots[starts + offset]] = self.last_block - offset

        keys = self._bucket_keys(source, starts)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match that lies within a single text."""
        starts = self._stops(words)
        starts = starts[words.text_of(starts) == words.text_of(starts + self.width - 1)]

        keys = self._bucket_keys(words, starts)
        low, high = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(starts, high - low)
        pattern_ids = self.by_key[concat_ranges(low, high - low)]

        for offset in range(self.width):
            expected = self.source.spell(self.firsts[pattern_ids] + offset)
            is_match = pc.equal(words.spell(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _stops(self, words: Words) -> np.ndarray:
        """Return the start offsets of the candidate windows that the shift table cannot rule out.

        Skipped words are never hashed. Each segment has its own cursor, so one vectorized step
        advances them all.
        """
        n_windows = len(words) - self.width + 1
        cursors = np.arange(0, n_windows, _SCAN_SEGMENT_WORDS)
        limits = np.minimum(cursors + _SCAN_SEGMENT_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            suffix_hashes = self._block_hashes(words, cursors + self.last_block)
            shifts = self.shifts[suffix_hashes % len(self.shifts)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Build lookup keys: the suffix hash selects a bucket, and the prefix hash filters it."""
        suffix_hashes = self._block_hashes(words, starts + self.last_block)
        return suffix_hashes << 32 | self._block_hashes(words, starts) >> 32

    def _block_hashes(self, words: Words, starts: np.ndarray) -> np.ndarray:
        word_indices = (starts[:, None] + np.arange(self.block)).ravel()
        return rolling_hashes(words.hashes(word_indices), self.block)[:: self.block]
