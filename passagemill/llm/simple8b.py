"""Block-based Simple-8b word-aligned encoding (Anh and Moffat, 2010) of 64-bit integers.

The top four bits of a word are a selector that sets how many values its 60-bit payload holds.
Selector 0 is the escape: its payload indexes a table of full-width values that are negative or need
more than 60 bits. Words never span blocks, so any range can be decoded using the block offsets.
"""

from dataclasses import dataclass

import numpy as np

from passagemill.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

_ESCAPE = 0
_PAYLOAD_BITS = 60
# Values per word and bits per value, indexed by selector.
_COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120])
_BITS = _PAYLOAD_BITS // _COUNTS


@dataclass(frozen=True)
class Packed:
    """Encoded integers. Block ``i`` is ``words[block_offsets[i]:block_offsets[i + 1]]``."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, BLOCK_VALUES)
        end_block = -(-stop // BLOCK_VALUES)
        words = self.words[
            self.block_offsets[first_block] : self.block_offsets[end_block]
        ]
        selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
        offsets = lengths_to_offsets(_COUNTS[selectors])
        values = np.empty(offsets[-1], np.int64)
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            bits = int(_BITS[selector])
            payloads = words[word_indices].view(np.int64)
            value_offsets = offsets[word_indices]
            for slot in range(_COUNTS[selector]):
                values[slot:][value_offsets] = payloads >> slot * bits & (1 << bits) - 1
            if selector == _ESCAPE:
                values[value_offsets] = self.escapes[values[value_offsets]]
        return values[offset_in_block : offset_in_block + stop - start]


def pack(values: np.ndarray) -> Packed:
    """Encode ``values``, greedily packing as many as possible into each word."""
    unsigned = values.astype(np.int64).view(np.uint64)
    best_selectors = _best_selectors(unsigned)
    block_starts = np.arange(0, len(values), BLOCK_VALUES)

    # Keep one cursor per block and advance all of them by one word per iteration.
    is_word_start = np.zeros(len(values), bool)
    cursors = block_starts
    block_ends = np.minimum(block_starts + BLOCK_VALUES, len(values))
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + _COUNTS[best_selectors[cursors]]
        cursors, block_ends = (
            cursors[cursors < block_ends],
            block_ends[cursors < block_ends],
        )
    word_starts = np.flatnonzero(is_word_start)

    selectors = best_selectors[word_starts]
    escape_indices = word_starts[selectors == _ESCAPE]
    unsigned[escape_indices] = np.arange(len(escape_indices))
    words = np.empty(len(word_starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = word_starts[word_indices]
        packed_words = np.full(
            len(word_indices), int(selector) << _PAYLOAD_BITS, np.uint64
        )
        for slot in range(_COUNTS[selector]):
            packed_words |= unsigned[slot:][value_offsets] << slot * int(
                _BITS[selector]
            )
        words[word_indices] = packed_words
    block_offsets = np.append(np.searchsorted(word_starts, block_starts), len(words))
    return Packed(words, block_offsets, values[escape_indices].astype(np.int64))


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position within its block."""
    # Start with the densest selector each value allows on its own.
    window_min = np.zeros(-(-len(values) // BLOCK_VALUES) * BLOCK_VALUES, np.uint8)
    downcast_values = values.astype(np.min_scalar_type(values.max(initial=0)))
    for bits in _BITS[1:].tolist():
        window_min[: len(values)] += downcast_values < 1 << bits
    window_min = window_min.reshape(-1, BLOCK_VALUES)

    # If a selector fits, so do all sparser ones, so counting those that fit gives the densest.
    best_selectors = np.zeros_like(window_min)
    for selector in range(1, len(_COUNTS)):
        if window_growth := _COUNTS[selector] - _COUNTS[selector - 1]:
            window_min = np.minimum(
                window_min[:, :-window_growth], window_min[:, window_growth:]
            )
        best_selectors[:, : window_min.shape[1]] += window_min >= selector
    return best_selectors.ravel()
