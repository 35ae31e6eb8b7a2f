"""Segment-level text encoding with caching, to avoid tokenizing the same word repeatedly."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from passagemill.llm.arrays import (
    as_binary,
    as_lists,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_strings,
)

# Bytes of text to encode at once. Larger slices benefit more from deduplicating words.
ENCODING_SLICE_BYTES = 2 << 20

# A cache key is a segment padded with 0xFF, which never occurs in UTF-8. Row n of _KEY_PADDING is
# the padding for an n-byte segment.
_KEY_BYTES = 32
_KEY_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)

_SLOTS_PER_SEGMENT = 4
_IDS_PER_SEGMENT = 8
_ABSENT = -1


class SegmentEncoder:
    """Encodes the distinct segments of a batch and caches the short ones for later batches.

    ``find_cuts`` marks the bytes at which tokenization is guaranteed to restart, so the ids match
    those from encoding each text whole. ``encode`` maps sorted, distinct segments to their ids.
    The cache holds up to ``capacity`` segments, at no more than 84 bytes each.
    """

    def __init__(
        self,
        find_cuts: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = 1_000_000,
    ):
        self.find_cuts, self.encode = find_cuts, encode
        self.remembered = _SegmentCache(capacity)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        content, text_bounds = from_binary(texts)
        is_boundary = np.append(self.find_cuts(content), True)
        # A boundary may depend on the next byte, which for a text's last byte is in another text.
        is_boundary[text_bounds - 1] = False
        is_boundary[text_bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(
            as_binary(content, segment_bounds).view(pa.string())
        )
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        ids, offsets = from_binary(ids, np.int32)
        return as_lists(ids, offsets[np.searchsorted(segment_bounds, text_bounds)])

    def _ids_of(self, segments: pa.StringArray) -> pa.BinaryArray:
        content, bounds = from_binary(segments)
        keys = _build_cache_keys(content, bounds)
        entries = self.remembered.find(keys)
        hits = np.flatnonzero(entries != _ABSENT)
        misses = np.flatnonzero(entries == _ABSENT)
        cached_ids = self.remembered.ids_of(entries[hits])

        misses = misses[pc.sort_indices(segments.take(misses)).to_numpy()]
        id_lists = pa.array(
            list(self.encode(to_strings(segments.take(misses)))), pa.list_(pa.int32())
        )
        new_ids = as_binary(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())
        is_cacheable = np.diff(bounds)[misses] < _KEY_BYTES
        self.remembered.add(keys[misses[is_cacheable]], new_ids.filter(is_cacheable))

        inverse_order = np.empty(len(segments), np.int64)
        inverse_order[np.concatenate([hits, misses])] = np.arange(len(segments))
        return pa.concat_arrays([cached_ids, new_ids]).take(inverse_order)


def no_cuts(content: np.ndarray) -> np.ndarray:
    """Treat each text as one segment, for tokenizers with no known safe split points."""
    return np.zeros(len(content), bool)


class _SegmentCache:
    """A fixed-size hash table from segment keys to token ids, with vectorized linear probing.

    A dict would need a Python string for every lookup, and twice the memory.
    """

    def __init__(self, capacity: int):
        self.slots = np.full(_SLOTS_PER_SEGMENT * capacity, _ABSENT, np.int32)
        self.keys = np.zeros((capacity, _KEY_BYTES // 8), np.uint64)
        self.ids = np.zeros(_IDS_PER_SEGMENT * capacity, np.int32)
        self.offsets = np.zeros(capacity + 1, np.int32)
        self.size = 0

    def __len__(self) -> int:
        return self.size

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's entry index, or `_ABSENT` on a cache miss."""
        entries = np.full(len(keys), _ABSENT)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            entries[pending] = candidates = self.slots[slots]
            is_mismatch = (
                self.keys.take(candidates, axis=0) != keys.take(pending, axis=0)
            ).any(axis=1)
            is_collision = is_mismatch & (candidates != _ABSENT)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.slots)
        return entries

    def ids_of(self, entries: np.ndarray) -> pa.BinaryArray:
        starts = self.offsets[entries]
        lengths = self.offsets[entries + 1] - starts
        return as_binary(
            self.ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def add(self, keys: np.ndarray, packed_ids: pa.BinaryArray) -> None:
        """Insert as many keys as fit, evicting if needed. The keys must not already be cached."""
        ids, offsets = from_binary(packed_ids, np.int32)
        if self._room_for(offsets) < len(keys):
            # Evict the newer half, since frequent words tend to be cached early.
            self.size //= 2
            self.slots[self.slots >= self.size] = _ABSENT
        n_new = self._room_for(offsets)
        id_offset = self.offsets[self.size]
        pending = self.size + np.arange(n_new)
        slots = self._first_slots(keys[:n_new])
        self.keys[pending] = keys[:n_new]
        self.offsets[pending + 1] = id_offset + offsets[1 : n_new + 1]
        self.ids[id_offset : id_offset + offsets[n_new]] = ids[: offsets[n_new]]
        self.size += n_new
        while len(pending):
            is_free = self.slots[slots] == _ABSENT
            self.slots[slots[is_free]] = pending[is_free]
            is_collision = self.slots[slots] != pending
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.slots)

    def _room_for(self, offsets: np.ndarray) -> int:
        n_free_ids = len(self.ids) - self.offsets[self.size]
        max_new_entries = int(np.searchsorted(offsets, n_free_ids, "right")) - 1
        return min(max_new_entries, len(self.keys) - self.size)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.T:
            hashes = mix64(hashes + column)
        return (hashes % len(self.slots)).view(np.int64)


def _build_cache_keys(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build each segment's cache key. Oversized segments get no padding, so they always miss."""
    padded = np.concatenate([content, np.zeros(_KEY_BYTES, np.uint8)])
    prefixes = sliding_window_view(padded, _KEY_BYTES)[bounds[:-1]].view(np.uint64)
    return prefixes | _KEY_PADDING.take(np.diff(bounds), axis=0, mode="clip")
