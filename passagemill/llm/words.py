"""Vectorized word splitting and hashing for batches of texts, without creating Python strings."""

import string

import numpy as np
import pyarrow as pa

from passagemill.llm.arrays import (
    SEED_STEP,
    as_binary,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Two definitions of a word, as lookup tables of the UTF-8 bytes a word may contain.
NON_SPACE = bytes(byte not in string.whitespace.encode() for byte in range(256))
ALPHANUMERIC_OR_NON_ASCII = bytes(
    byte in _ALPHANUMERIC or byte >= 0x80 for byte in range(256)
)


def classify_bytes(content: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table."""
    return np.frombuffer(content.tobytes().translate(lookup_table), bool)


class Words:
    """The words in a batch of texts, indexed consecutively across texts. Null texts have no words.

    Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``, and the bytes of word ``w`` are
    ``content[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes):
        content, self.text_bounds = from_binary(texts)
        in_word = classify_bytes(content, word_byte_table)
        before = np.insert(in_word, 0, False)
        after = np.append(in_word, False)
        is_boundary = before != after
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary & after)
        self.ends = np.flatnonzero(is_boundary & before)
        self.offsets = np.searchsorted(self.starts, self.text_bounds)
        # The padding lets `hashes` read eight bytes from any position.
        self.content = np.concatenate([content, np.zeros(8, np.uint8)])

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text containing that word."""
        return np.searchsorted(self.offsets, indices, side="right") - 1

    def spell(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of the words at ``indices``."""
        lengths = self.ends[indices] - self.starts[indices]
        return as_binary(
            self.content[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each sliding window, and the window count per text.

        Each window covers ``window_size`` words and never crosses a text boundary.
        """
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), window_counts

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each word at ``indices``, computed over all of its bytes."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        hashes = (
            mix64(self._eight_bytes(starts, lengths))
            + lengths.view(np.uint64) * SEED_STEP
        )

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunk_hashes = mix64(
            self._eight_bytes(starts[word_idx] + offsets, lengths[word_idx] - offsets)
        )
        np.add.at(hashes, word_idx, mix64(chunk_hashes + offsets.view(np.uint64)))
        return mix64(hashes)

    def _eight_bytes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        strided_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]


def rolling_hashes(
    word_hashes: np.ndarray, window_size: int, seed: int = 1
) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``window_size`` words."""
    multiplier = mix64(np.array([seed], np.uint64))[0] | np.uint64(1)
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    window_hashes = word_hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= multiplier
        window_hashes += word_hashes[offset : offset + n_windows]
    return mix64(window_hashes)
