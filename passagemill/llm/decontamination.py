"""Detect benchmark contamination in a training corpus.

The benchmark is broadcast so that documents can be searched without a shuffle. A benchmark too
large for one task's memory is partitioned, and the corpus is scanned once per partition.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagemill.llm.arrays import as_lists, distinct, lengths_to_offsets, concat_ranges
from passagemill.llm.rows import select_keyed_texts, row_key, text
from passagemill.llm.tasks import cache_per_worker, temp_column_name, with_arrow_columns
from passagemill.llm.words import ALPHANUMERIC_OR_NON_ASCII, Words
from passagemill.llm.wu_manber import WuManber
from passagemill.sources.storage import materialize

_HIT_LISTS = ("hit_words", "item_ids")
_BYTES_PER_ITEM = 32


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 8 << 20
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Any
    ``window`` consecutive words of an item form a pattern; a shorter item is a single pattern. Adds
    the columns ``n_words``, ``hit_words`` (zero-based positions of the matched words) and
    ``item_ids`` (ids of the matched items, as sorted strings). At most ``part_bytes`` of the
    benchmark, plus one item, are broadcast at a time.

    Null and empty texts have no words, and long texts are not truncated. Each row is processed
    independently, regardless of its id. Duplicate items are listed once; an item with a null id
    contributes to ``hit_words`` but not to ``item_ids``. Existing columns with the output names are
    overwritten. An empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = materialize(
        benchmark.select(F.col("item_id").cast("string"), text()).distinct()
    )
    first_part, *other_parts = _partition_benchmark(items, part_bytes)
    annotated = _find_benchmark_matches(docs, first_part, window)
    if not other_parts:
        return annotated

    def materialize_hits(part: DataFrame) -> DataFrame:
        hits = _find_benchmark_matches(select_keyed_texts(docs), part, window).filter(
            F.size("hit_words") > 0
        )
        return materialize(hits.select("row_key", *_HIT_LISTS))

    key_col = temp_column_name()
    hits_col = temp_column_name()
    hits_agg = F.struct(
        *(F.flatten(F.collect_set(name)).alias(name) for name in _HIT_LISTS)
    )
    other_hits = reduce(DataFrame.union, map(materialize_hits, other_parts))
    other_hits = other_hits.groupBy(F.col("row_key").alias(key_col)).agg(
        hits_agg.alias(hits_col)
    )
    joined = annotated.withColumn(key_col, row_key()).join(other_hits, key_col, "left")
    merged_cols = {
        name: _sorted_union(name, F.col(hits_col)[name]) for name in _HIT_LISTS
    }
    return joined.withColumns(merged_cols).drop(key_col, hits_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, with columns unchanged."""
    annotated = find_contamination(
        docs.select("doc_id", "text", F.struct("*").alias("row")), benchmark, **options
    )
    return annotated.filter(F.size("hit_words") == 0).select("row.*")


def _partition_benchmark(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, increasing the partition count until each fits the size limit."""
    item_bytes = F.octet_length("text") + _BYTES_PER_ITEM
    n_parts = 1
    while True:
        part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
        part_sizes = items.groupBy(part_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = part_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= part_bytes:
            return [items.filter(part_id == i) for i in range(n_parts)]
        n_parts = math.ceil(n_parts * max_size / part_bytes)


def _find_benchmark_matches(
    docs: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    get_matcher = cache_per_worker(
        docs.sparkSession, _BenchmarkMatcher, items.toArrow(), window
    )
    output_schema = "n_words bigint, hit_words array<int>, item_ids array<string>"
    return with_arrow_columns(
        docs, lambda texts: get_matcher().search(texts), [text()], output_schema
    )


def _sorted_union(col_name: str, other_col: Column) -> Column:
    return F.array_sort(F.array_union(col_name, F.coalesce(other_col, F.col(col_name))))


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC_OR_NON_ASCII)


class _BenchmarkMatcher:
    """Matches texts against the word n-grams of benchmark items.

    Each pattern length has its own tables, so short items do not slow down matching of the rest.
    """

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = pc.unique(items["item_id"]).sort()
        item_indices = pc.index_in(items["item_id"], self.item_ids).to_numpy()
        words = _words(items["text"])
        word_ids = pc.dictionary_encode(
            words.spell(np.arange(len(words)))
        ).indices.to_numpy()
        widths = np.minimum(words.counts, window)

        self.by_width = []
        for width in distinct(widths[widths > 0]).tolist():
            n_windows = np.where(widths == width, words.counts - width + 1, 0)
            starts = concat_ranges(words.offsets[:-1], n_windows)
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, width)[starts]
            _, unique_indices, pattern_ids = np.unique(
                ngrams.view(f"V{ngrams[0].nbytes}")[:, 0],
                return_index=True,
                return_inverse=True,
            )
            grouped_items = np.repeat(item_indices, n_windows)[np.argsort(pattern_ids)]
            items_by_pattern = as_lists(
                grouped_items, lengths_to_offsets(np.bincount(pattern_ids))
            )
            self.by_width.append(
                (WuManber(words, starts[unique_indices], width), items_by_pattern)
            )

    def search(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        words = _words(texts)
        n_items = max(len(self.item_ids), 1)
        is_hit = np.zeros(len(words), bool)
        text_item_keys = [np.empty(0, np.int64)]
        for matcher, items_by_pattern in self.by_width:
            starts, pattern_ids = matcher.find(words)
            is_hit[starts[:, None] + np.arange(matcher.width)] = True
            n_patterns = len(items_by_pattern)
            text_pattern_keys = distinct(
                words.text_of(starts) * n_patterns + pattern_ids
            )
            text_indices, pattern_ids = divmod(text_pattern_keys, n_patterns)
            matched_items = items_by_pattern.take(pattern_ids)
            text_indices = np.repeat(text_indices, matched_items.value_lengths())
            text_item_keys.append(
                text_indices * n_items + matched_items.flatten().to_numpy()
            )

        hits = np.flatnonzero(is_hit)
        positions = (hits - words.offsets[words.text_of(hits)]).astype(np.int32)
        text_indices, item_indices = divmod(
            distinct(np.concatenate(text_item_keys)), n_items
        )
        has_id = item_indices < len(self.item_ids) - self.item_ids.null_count
        items_per_text = np.bincount(text_indices[has_id], minlength=len(texts))
        return [
            words.counts,
            as_lists(positions, np.searchsorted(hits, words.offsets)),
            as_lists(
                self.item_ids.take(item_indices[has_id]),
                lengths_to_offsets(items_per_text),
            ),
        ]
