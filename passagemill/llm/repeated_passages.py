"""Substring deduplication with fixed-block anchors.

Each document is split into non-overlapping blocks (anchors) short enough that every window of
``min_words`` contains a complete one. Any duplicate of that window therefore has a rolling block
that matches the anchor. The algorithm runs two exchanges between document shards and hash buckets:

1. Probe. Shards send a short key for every rolling block and flag the anchors. Buckets return the
   keys that are an anchor in some document and occur in at least two documents.
2. Extend. Shards expand each hit in both directions to all windows that contain it and send their
   full hashes. Buckets return the smallest document id for each shared window.

Overlapping confirmed windows are then merged into maximal repeats. Occurrences are never compared
pairwise and a shard sends each hash once, so even a passage in a third of the corpus costs one
record per shard. The texts are shuffled once: Spark reuses that exchange for all three passes over
a shard.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagemill.llm.arrays import (
    as_binary,
    as_lists,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from passagemill.llm.rows import select_keyed_texts
from passagemill.llm.tasks import MESSAGE_SCHEMA, pack_messages
from passagemill.llm.words import NON_SPACE, Words, rolling_hashes
from passagemill.operators.joins import salted_join
from passagemill.operators.partitioning import get_task_slots
from passagemill.sources.storage import materialize

# A probe packs 30 bits of a block's hash with these two flags. Its bucket adds more hash bits, and
# a collision only costs an extension that finds no match.
_IS_ANCHOR, _IS_SHARED = 1, 2
_PROBE_HASH_MASK = 0xFFFFFFFC

_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("first_id", "<i8"), ("is_shared", "?")])

_RESULT_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_words bigint, n_removed bigint, text string, "
    "repeats array<struct<start: bigint, end: bigint, source_id: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared in the original input, without normalization.
    For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` with its
    whitespace preserved, and ``repeats``: the removed word ranges (0-based, end exclusive), each
    with its smallest source document id. Windows are considered equal if their bucket and 64-bit
    hash match. A task holds about ``shard_bytes`` of text at a time; if the duplicates of one row
    exceed that, rows are deduplicated first and the results are joined back to the duplicates.

    Null text is treated as empty, and texts are never truncated. Rows with the same id are not
    deduplicated against each other, and each gets its own result. Rows with a null id are excluded
    from matching. Other columns are ignored. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_keyed_texts(docs)
    row_bytes = F.octet_length("text") + 8
    sizes = texts.groupBy("row_key").agg(
        F.max(row_bytes).alias("one"), F.sum(row_bytes).alias("total")
    )
    size_stats = sizes.selectExpr("sum(total)", "sum(one)", "max(total - one)").first()
    total_shards, distinct_shards, max_duplicate_shards = (
        (n_bytes or 0) / shard_bytes for n_bytes in size_stats
    )
    if max_duplicate_shards <= 1:
        return _cut_in_shards(texts, min_words, math.ceil(total_shards)).drop(
            "text_hash"
        )

    distinct_texts = materialize(texts.dropDuplicates(["row_key"]))
    results = _cut_in_shards(distinct_texts, min_words, math.ceil(distinct_shards))
    results = results.withColumn("row_key", F.struct("doc_id", "text_hash")).drop(
        "text_hash"
    )
    rows = materialize(
        texts.select("row_key", F.monotonically_increasing_id().alias("row_no"))
    )
    return salted_join(rows, results, "row_key", ["row_no"]).drop(*rows.columns)


def _cut_in_shards(texts: DataFrame, min_words: int, min_shards: int) -> DataFrame:
    n_shards = max(min_shards, get_task_slots(texts.sparkSession))

    def build_probes(shard: pa.Table) -> pa.Table:
        return _Shard(shard, min_words).probe(n_buckets=n_shards)

    def extend_hits(shard: pa.Table, hits: pa.Table) -> pa.Table:
        return _Shard(shard, min_words).extend(hits, n_buckets=n_shards)

    def remove_repeats(shard: pa.Table, repeats: pa.Table) -> pa.Table:
        return _Shard(shard, min_words).cut(repeats)

    shard_id = F.pmod(F.xxhash64("row_key"), F.lit(n_shards)).alias("shard")
    shards = (
        texts.select("row_key.*", "text", shard_id)
        .repartition("shard")
        .groupBy("shard")
    )
    probes = shards.applyInArrow(build_probes, MESSAGE_SCHEMA)
    hits = probes.groupBy("receiver").applyInArrow(_match_anchors, MESSAGE_SCHEMA)
    windows = shards.cogroup(hits.groupBy("receiver")).applyInArrow(
        extend_hits, MESSAGE_SCHEMA
    )
    repeats = windows.groupBy("receiver").applyInArrow(
        _find_first_occurrences, MESSAGE_SCHEMA
    )
    return shards.cogroup(repeats.groupBy("receiver")).applyInArrow(
        remove_repeats, _RESULT_SCHEMA
    )


class _Shard:
    """One shard of documents, with a method for each of the three passes over it."""

    def __init__(self, docs: pa.Table, min_words: int):
        self.number = docs["shard"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.text_hashes = docs["text_hash"]
        self.window_words = min_words
        self.block_words = (min_words + 1) // 2
        self.words = Words(docs["text"], NON_SPACE)
        self.word_hashes = self.words.hashes()

    def probe(self, n_buckets: int) -> pa.Table:
        block_starts, positions, doc_ids = self._runs_of(self.block_words)
        keys = self._block_keys(block_starts, n_buckets)
        order = np.argsort(keys)
        group_starts, _ = find_runs(keys[order])
        is_anchor = np.logical_or.reduceat(
            (positions % self.block_words == 0)[order], group_starts
        )
        _, is_shared = _min_id_and_shared_flag(doc_ids[order], group_starts)

        keys = keys[order[group_starts]]
        probes = keys | is_anchor * _IS_ANCHOR | is_shared * _IS_SHARED
        return pack_messages(probes.astype("<u4"), keys >> 32, self.number)

    def extend(self, hits: pa.Table, n_buckets: int) -> pa.Table:
        probes, buckets = _unpack_messages(hits, "<u4")
        block_starts, _, _ = self._runs_of(self.block_words)
        hit_keys = pa.array(buckets << 32 | probes)
        is_hit = np.zeros(len(self.words), bool)
        is_hit[block_starts] = pc.is_in(
            self._block_keys(block_starts, n_buckets), hit_keys
        )

        window_starts, _, doc_ids = self._runs_of(self.window_words)
        hits_before = lengths_to_offsets(is_hit)
        blocks_per_window = self.window_words - self.block_words + 1
        has_hit = (
            hits_before[window_starts + blocks_per_window] > hits_before[window_starts]
        )
        window_starts = window_starts[has_hit]
        doc_ids = doc_ids[has_hit]

        hashes = self._window_hashes(window_starts)
        order = np.argsort(hashes)
        group_starts, _ = find_runs(hashes[order])
        windows = np.empty(len(group_starts), _WINDOW_DTYPE)
        windows["hash"] = hashes[order[group_starts]]
        windows["first_id"], windows["is_shared"] = _min_id_and_shared_flag(
            doc_ids[order], group_starts
        )
        # Bucket by a second hash so that the collision rate does not grow with the corpus.
        buckets = (
            self._window_hashes(window_starts[order[group_starts]], seed=2) % n_buckets
        )
        return pack_messages(windows, buckets, self.number)

    def cut(self, repeats: pa.Table) -> pa.Table:
        shared_windows, _ = _unpack_messages(repeats, _WINDOW_DTYPE)
        window_starts, _, doc_ids = self._runs_of(self.window_words)
        matches = pc.index_in(
            self._window_hashes(window_starts), pa.array(shared_windows["hash"].copy())
        )
        matched_indices = np.flatnonzero(matches.is_valid())
        source_ids = shared_windows["first_id"][matches.drop_null().to_numpy()]
        is_duplicate = source_ids < doc_ids[matched_indices]
        spans = _merge_overlapping_windows(
            self.words,
            window_starts[matched_indices[is_duplicate]],
            self.window_words,
            source_ids[is_duplicate],
        )
        row_keys = {"doc_id": self.doc_ids, "text_hash": self.text_hashes}
        return pa.table(row_keys | _remove_spans(self.words, *spans))

    def _runs_of(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, in-document position and doc id of each ``width``-word n-gram.

        Documents with a null id are skipped.
        """
        ngram_counts = (
            np.maximum(self.words.counts - width + 1, 0)
            * self.doc_ids.is_valid().to_numpy()
        )
        positions = concat_ranges(0, ngram_counts)
        starts = positions + np.repeat(self.words.offsets[:-1], ngram_counts)
        return (
            starts,
            positions,
            np.repeat(self.doc_ids.fill_null(0).to_numpy(), ngram_counts),
        )

    def _window_hashes(self, window_starts: np.ndarray, seed: int = 1) -> np.ndarray:
        return rolling_hashes(self.word_hashes, self.window_words, seed)[window_starts]

    def _block_keys(self, block_starts: np.ndarray, n_buckets: int) -> np.ndarray:
        """Pack each block's bucket into the high 32 bits and its probe hash into the low 32."""
        hashes = rolling_hashes(self.word_hashes, self.block_words)[block_starts]
        buckets = (hashes >> 32) * n_buckets >> 32
        return (buckets << 32 | hashes & _PROBE_HASH_MASK).view(np.int64)


def _match_anchors(received: pa.Table) -> pa.Table:
    """Return a bucket's probe hashes that match an anchor and occur in multiple documents."""
    probes, shards = _unpack_messages(received, "<u4")
    sorted_probes = np.sort(probes)
    group_starts, n_shards = find_runs(sorted_probes & _PROBE_HASH_MASK)
    merged = np.bitwise_or.reduceat(sorted_probes, group_starts)
    is_hit = (merged & _IS_ANCHOR > 0) & ((n_shards > 1) | (merged & _IS_SHARED > 0))
    hashes = probes & _PROBE_HASH_MASK
    hit_indices = np.flatnonzero(
        pc.is_in(hashes, pa.array(merged[is_hit] & _PROBE_HASH_MASK))
    )
    return pack_messages(
        hashes[hit_indices], shards[hit_indices], received["receiver"][0].as_py()
    )


def _find_first_occurrences(received: pa.Table) -> pa.Table:
    """Find the smallest document id for each window in a bucket.

    Results are sent only to shards that may have words to remove.
    """
    windows, shards = _unpack_messages(received, _WINDOW_DTYPE)
    order = np.argsort(windows["hash"])
    windows = windows.take(order)
    shards = shards[order]
    group_starts, n_shards = find_runs(windows["hash"])
    first_ids = np.repeat(
        np.minimum.reduceat(windows["first_id"], group_starts), n_shards
    )
    needs_reply = (first_ids < windows["first_id"]) | windows["is_shared"]
    windows["first_id"] = first_ids
    return pack_messages(
        windows[needs_reply], shards[needs_reply], received["receiver"][0].as_py()
    )


def _unpack_messages(
    received: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into their records and the sender of each record."""
    records, offsets = from_binary(received["records"], dtype)
    return records, np.repeat(received["sender"].to_numpy(), np.diff(offsets))


def _min_id_and_shared_flag(
    doc_ids: np.ndarray, group_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's smallest id and whether the group has more than one distinct id."""
    first_ids = np.minimum.reduceat(doc_ids, group_starts)
    return first_ids, first_ids < np.maximum.reduceat(doc_ids, group_starts)


def _merge_overlapping_windows(
    words: Words, starts: np.ndarray, width: int, source_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted windows that overlap or are adjacent within a text.

    Returns the start, end and smallest source id of each merged span.
    """
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > width) | (np.diff(words.text_of(starts)) > 0)
    first_windows = np.flatnonzero(is_boundary[:-1])
    last_windows = np.flatnonzero(is_boundary[1:])
    return (
        starts[first_windows],
        starts[last_windows] + width,
        np.minimum.reduceat(source_ids, first_windows),
    )


def _remove_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, source_ids: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    span_offsets = np.searchsorted(starts, words.offsets)
    span_bytes = words.ends[ends - 1] - words.starts[starts]
    remaining = np.delete(
        words.content, concat_ranges(words.starts[starts], span_bytes)
    )
    text_bounds = words.text_bounds - lengths_to_offsets(span_bytes)[span_offsets]
    doc_starts = words.offsets[words.text_of(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts, source_ids],
        ["start", "end", "source_id"],
    )
    return {
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "text": as_binary(remaining, text_bounds).view(pa.string()),
        "repeats": as_lists(spans, span_offsets),
    }
