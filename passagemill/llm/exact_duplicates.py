"""Exact deduplication by a tree merge of sorted digest runs.

Every partition sorts its digests into runs. In each round, ``fan_in`` adjacent tree nodes combine
their runs, as in a binomial reduction, and merge them into one entry per text. A plain tree
reduction would end in a single task. Here the digest space is split into more ranges as the number
of nodes shrinks, so each merge stays the same size. Runs are pre-aggregated, so even a heavily
duplicated text has only one entry per run from the start.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagemill.llm.arrays import as_binary, from_binary, find_runs
from passagemill.llm.rows import filter_kept_rows, select_keyed_texts
from passagemill.llm.tasks import MESSAGE_SCHEMA, pack_messages, with_arrow_columns
from passagemill.operators.joins import salted_join
from passagemill.operators.partitioning import get_task_slots
from passagemill.sources.storage import materialize_with_metrics

# A fingerprint is a text's SHA-256, its length and an independent 64-bit hash. Entries merge only
# if all three match, which verifies a digest match at every level without shuffling the texts.
_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "S48"), ("rank", "<i8"), ("has_id", "?"), ("size", "<i8")]
)
_SHA256_BYTES = 32
_MAX_RANK = np.iinfo(np.int64).max


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    fold_case: bool = False,
    fan_in: int = 8,
    merge_rows: int = 500_000,
) -> DataFrame:
    """Group rows by identical text and report, for each row, which document to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the binary SHA-256 ``digest`` and
    ``row_key``. ``keep`` selects the "smallest" or "largest" id, ``fold_case`` lower-cases A-Z
    before hashing, and each merge processes about ``merge_rows`` entries.

    Null text is treated as empty, and long texts are not truncated. Identical rows all count toward
    ``group_size`` and get the same result. Non-null ids take precedence; if a text has only null
    ids, its ``keep_id`` is null and it is kept. Other columns are ignored. Empty input produces
    empty output.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # The merge retains the smallest rank. Flipping the bits reverses the order without overflow.
    rank_fn = F.bitwise_not if keep == "largest" else F.col

    fingerprint_fn = partial(_fingerprints, fold_case=fold_case)
    rows = with_arrow_columns(
        select_keyed_texts(docs), fingerprint_fn, ["text"], "fingerprint binary"
    )
    rows, n_rows = materialize_with_metrics(rows.select("row_key", "fingerprint"))
    ranked = rows.select("fingerprint", rank_fn("row_key.doc_id").alias("rank"))
    n_merges = max(math.ceil(n_rows / merge_rows), get_task_slots(docs.sparkSession))
    duplicate_groups = _tree_merge(ranked, fan_in, n_merges)

    doc_id = F.col("row_key.doc_id")
    keep_id = F.coalesce(rank_fn("rank"), doc_id)
    return salted_join(
        rows, duplicate_groups, "fingerprint", ["row_key"], "left"
    ).select(
        doc_id,
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        F.substring("fingerprint", 1, _SHA256_BYTES).alias("digest"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per distinct text, with all columns. See `find_exact_duplicates` for options."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, **options))


def _tree_merge(ranked: DataFrame, fan_in: int, n_merges: int) -> DataFrame:
    """Return the minimum ``rank`` and the group ``size`` of each duplicated fingerprint."""
    node_counts = [max(math.ceil(ranked.rdd.getNumPartitions() / fan_in), 1)]
    while node_counts[-1] > 1:
        node_counts.append(math.ceil(node_counts[-1] / fan_in))
    first_round, *later_rounds = (
        _MergeRound(fan_in, math.ceil(n_merges / n_nodes)) for n_nodes in node_counts
    )

    messages = first_round.start(ranked)
    for next_round in later_rounds:
        messages = next_round.carry_on(messages)
    output_schema = "fingerprint binary, rank bigint, size bigint"
    return messages.groupBy("receiver").applyInArrow(
        _find_duplicate_fingerprints, output_schema
    )


class _MergeRound:
    """One shuffle round. A message's sender is a group of nodes; its receiver is a digest range."""

    def __init__(self, fan_in: int, n_ranges: int):
        self.fan_in, self.n_ranges = fan_in, n_ranges

    def start(self, ranked: DataFrame) -> DataFrame:
        """Sort each partition's rows into runs and emit them as messages."""

        def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = np.empty(batch.num_rows, _ENTRY_DTYPE)
                entries["fingerprint"], _ = from_binary(
                    batch["fingerprint"], _ENTRY_DTYPE["fingerprint"]
                )
                entries["rank"] = batch["rank"].fill_null(_MAX_RANK)
                entries["has_id"], entries["size"] = batch["rank"].is_valid(), 1
                yield from self._send(
                    _merge_sorted_runs(entries), batch["holder"][0].as_py()
                ).to_batches()

        return ranked.withColumn("holder", F.spark_partition_id()).mapInArrow(
            sort_batches, MESSAGE_SCHEMA
        )

    def carry_on(self, messages: DataFrame) -> DataFrame:
        """Merge the runs from the previous round and emit the result as messages."""

        def merge_runs(received: pa.Table) -> pa.Table:
            entries, _ = from_binary(received["records"], _ENTRY_DTYPE)
            return self._send(
                _merge_sorted_runs(entries), received["sender"][0].as_py()
            )

        return messages.groupBy("sender", "receiver").applyInArrow(
            merge_runs, MESSAGE_SCHEMA
        )

    def _send(self, run: np.ndarray, node_id: int) -> pa.Table:
        leading_bits = run["fingerprint"].astype("S4").view(">u4").astype(np.int64)
        return pack_messages(
            run, leading_bits * self.n_ranges >> 32, node_id // self.fan_in
        )


def _merge_sorted_runs(entries: np.ndarray) -> np.ndarray:
    """Merge entries into a single sorted run with one entry per fingerprint.

    NumPy's stable sort detects the already sorted runs and merges them.
    """
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    starts, _ = find_runs(entries["fingerprint"])
    run = entries[starts]
    for field, ufunc in (
        ("rank", np.minimum),
        ("has_id", np.logical_or),
        ("size", np.add),
    ):
        run[field] = ufunc.reduceat(entries[field], starts)
    return run


def _find_duplicate_fingerprints(received: pa.Table) -> pa.Table:
    run = _merge_sorted_runs(from_binary(received["records"], _ENTRY_DTYPE)[0])
    run = run[run["size"] > 1]
    return pa.table(
        {
            "fingerprint": as_binary(run["fingerprint"], np.arange(len(run) + 1)),
            "rank": pa.array(run["rank"].copy(), mask=~run["has_id"]),
            "size": run["size"].copy(),
        }
    )


def _fingerprints(texts: pa.Array, fold_case: bool) -> list[pa.Array]:
    contents = (
        (pc.ascii_lower(texts) if fold_case else texts).cast(pa.binary()).to_pylist()
    )
    fingerprints = [
        hashlib.sha256(content).digest()
        + len(content).to_bytes(8)
        + xxhash.xxh3_64_digest(content)
        for content in contents
    ]
    return [pa.array(fingerprints, pa.binary())]
