"""Near-duplicate detection with SetSketch registers and locality-sensitive hashing (LSH).

Documents with identical shingle sets are collapsed into one. Sets that match on a band of registers
hash to the same bucket, where each is paired only with the bucket's first set (its leader). Pairs
whose registers suggest that they could reach the threshold are then verified on their full sets.

This resolves buckets of near duplicates with one pair per member. Members that remain in different
components, such as documents that share only boilerplate, go through an exact prefix filter, whose
candidate pairs are estimated and verified in the same way. As a result, no bucket is capped or
expanded into all pairs.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagemill.llm.arrays import as_binary, as_lists, from_binary
from passagemill.llm.components import connected_components
from passagemill.llm.prefix_filter import PrefixFilter
from passagemill.llm.rows import (
    broadcast_if_small,
    filter_kept_rows,
    select_keyed_texts,
)
from passagemill.llm.set_sketch import (
    REGISTER_DTYPE,
    JointLikelihood,
    shingle_sets,
    compute_sketches,
)
from passagemill.llm.tasks import with_arrow_columns
from passagemill.operators.joins import salted_join
from passagemill.sources.storage import materialize, materialize_with_metrics

# A pair is pruned only if the log-likelihood ratio of its estimate to the threshold is this high.
# The false negative rate is about 1e-8 for pairs exactly at the threshold.
_DECISIVE_LOG_RATIO = 16.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    Two documents match if the Jaccard similarity of their shingle sets (``shingle_words`` words per
    shingle) is at least ``percent``. With the default bands, the probability that a pair shares no
    bucket is 5e-6 at the default threshold and 5e-8 at 80% similarity.
    """

    percent: int = 75
    shingle_words: int = 5
    n_bands: int = 32
    band_registers: int = 4

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.n_registers) < 1:
            raise ValueError("percent must be from 1 to 100, and all sizes at least 1")

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_registers

    def sketches(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Compute the size, digest and sketch registers of each text's shingle set."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        digests = [
            hashlib.sha256(shingle_set).digest()[:16]
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        registers = compute_sketches(shingles, offsets, self.n_registers).ravel()
        register_offsets = np.arange(len(texts) + 1) * self.n_registers
        return [
            np.diff(offsets),
            pa.array(digests),
            as_binary(registers, register_offsets),
        ]

    def full_sets(self, texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        return [as_lists(shingles.view(np.int64), offsets)]

    def plausible(
        self, left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array
    ) -> list[np.ndarray]:
        """Return whether each pair could reach the threshold, given its registers and set sizes."""
        left, right = (
            from_binary(side, REGISTER_DTYPE)[0].reshape(-1, self.n_registers)
            for side in (left, right)
        )
        likelihood = JointLikelihood(left, right, n_left.to_numpy(), n_right.to_numpy())
        threshold = self.percent / 100
        estimate = likelihood.estimate()
        is_inconclusive = (
            likelihood.log_at(estimate) - likelihood.log_at(threshold)
            < _DECISIVE_LOG_RATIO
        )
        return [
            (likelihood.ceiling >= threshold)
            & ((estimate >= threshold) | is_inconclusive)
        ]

    def linked(self, left: pa.Array, right: pa.Array) -> list[np.ndarray]:
        """Return whether each pair's exact Jaccard similarity reaches the threshold."""
        pairs = zip(
            left.to_numpy(zero_copy_only=False), right.to_numpy(zero_copy_only=False)
        )
        intersection = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        union = (
            left.value_lengths().to_numpy()
            - intersection
            + right.value_lengths().to_numpy()
        )
        return [100 * intersection >= self.percent * union]


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to its connected component in the near-duplicate graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id), ``kept``
    (whether that is the row's own id) and ``row_key``. Shingles come from `shingle_sets` and are
    compared by 64-bit hash.

    A null text or one without words has no shingles and matches nothing. Long texts are not
    truncated. Each row is evaluated on its own text, and identical rows get the same result.
    Non-null ids take precedence; a component with only null ids has a null ``component_id`` and is
    kept. Other columns are ignored. Empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    output_schema = "n_shingles bigint, digest binary, registers binary"
    rows = materialize(
        with_arrow_columns(texts, similarity.sketches, ["text"], output_schema).drop(
            "text"
        )
    )
    sets, _, max_copies = materialize_with_metrics(
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row_key.doc_id").alias("first_id"),
            F.count("*").alias("n_copies"),
            *(
                F.first(name).alias(name)
                for name in ("row_key", "n_shingles", "registers")
            ),
        )
        .withColumn("set_id", F.monotonically_increasing_id()),
        F.max("n_copies"),
    )
    graph = _SimilarityGraph(texts, sets, similarity)
    graph.find_links()

    doc_id = F.col("row_key.doc_id")
    component_id = F.coalesce("component_id", doc_id)
    rows = rows.drop("registers")
    components = graph.component_ids()
    return salted_join(
        rows, components, "digest", ["row_key"], "left", max_copies
    ).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row (the smallest id) per `find_near_duplicates` component, with all columns."""
    return filter_kept_rows(docs, find_near_duplicates(docs, similarity))


class _SimilarityGraph:
    """Tracks the connected components formed by verified matches between distinct shingle sets."""

    def __init__(self, texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig):
        self.texts = texts
        self.sets = sets
        self.similarity = similarity
        self.labels = sets.selectExpr("set_id AS node", "set_id AS label").limit(0)

    def find_links(self) -> None:
        followers, n_followers, max_bucket_size = self._bucket_followers()
        if n_followers == 0:
            return
        self._link(followers.selectExpr("leader AS a", "set_id AS b").distinct())
        if max_bucket_size == 2:
            return

        is_split = (F.min("label") < F.max("label")).alias("is_split")
        split_buckets = (
            self._labelled(followers).groupBy("bucket").agg(is_split).filter("is_split")
        )
        members = salted_join(
            followers, split_buckets, "bucket", ["set_id"], max_key_rows=max_bucket_size
        )
        if (unresolved_sets := self._full_sets(members)) is not None:
            for pairs in PrefixFilter(unresolved_sets, self.similarity.percent).propose(
                self._labelled
            ):
                self._link(pairs, unresolved_sets)

    def component_ids(self) -> DataFrame:
        """Map each set's ``digest`` to the smallest document id in its component."""
        labelled = self._labelled(self.sets.select("set_id", "digest", "first_id"))
        min_ids, _, max_component_size = materialize_with_metrics(
            labelled.groupBy("label")
            .agg(F.min("first_id").alias("smallest_id"), F.count("*").alias("n_sets"))
            .filter("n_sets > 1"),
            F.max("n_sets"),
        )
        joined = salted_join(
            labelled,
            min_ids,
            "label",
            ["set_id"],
            "left",
            max_key_rows=max_component_size or 1,
        )
        return joined.select(
            "digest", F.coalesce("smallest_id", "first_id").alias("component_id")
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Add the ``label`` of each row's component."""
        joined = df.join(
            self.labels.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        return joined.withColumn("label", F.coalesce("label", "set_id"))

    def _bucket_followers(self) -> tuple[DataFrame, int, int]:
        """Pair the ``leader`` of each ``bucket`` with the bucket's other sets (its followers).

        Returns the pairs, their count and the size of the largest bucket.
        """
        band_bytes = self.similarity.band_registers * REGISTER_DTYPE.itemsize
        band_hashes = [
            F.xxhash64(
                F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.similarity.n_bands)
        ]
        members = self.sets.select(
            "set_id", F.explode(F.array(*band_hashes)).alias("bucket")
        )
        buckets, n_buckets, max_bucket_size = materialize_with_metrics(
            members.groupBy("bucket")
            .agg(F.min("set_id").alias("leader"), F.count("*").alias("n_sets"))
            .filter("n_sets > 1"),
            F.max("n_sets"),
        )
        leaders = broadcast_if_small(buckets.drop("n_sets"), n_buckets)
        joined = salted_join(
            members, leaders, "bucket", ["set_id"], max_key_rows=max_bucket_size or 1
        )
        return (
            *materialize_with_metrics(joined.filter("set_id != leader")),
            max_bucket_size,
        )

    def _link(self, pairs: DataFrame, full_sets: DataFrame | None = None) -> None:
        """Prune pairs by estimated similarity, verify the rest and merge the matched components."""
        sketch_pairs = _join_pair_sets(
            pairs, self.sets.select("set_id", "registers", "n_shingles")
        )
        input_cols = ["a_registers", "b_registers", "a_n_shingles", "b_n_shingles"]
        candidates, n_candidates = materialize_with_metrics(
            _filter_pairs(sketch_pairs, self.similarity.plausible, input_cols)
        )
        if n_candidates == 0:
            return
        if full_sets is None:
            full_sets = self._full_sets(
                candidates.selectExpr("explode(array(a, b)) AS set_id")
            )
        set_pairs = _join_pair_sets(candidates, full_sets)
        edges = _filter_pairs(
            set_pairs, self.similarity.linked, ["a_shingles", "b_shingles"]
        )
        self.labels = connected_components(
            edges.union(self.labels.filter("node != label"))
        )

    def _full_sets(self, set_ids: DataFrame) -> DataFrame | None:
        """Recompute and materialize ``shingles`` per ``set_id``; return None if there are none."""
        keys = self.sets.join(set_ids.select("set_id").distinct(), "set_id")
        keys, n_keys = materialize_with_metrics(keys.select("set_id", "row_key"))
        if n_keys == 0:
            return None
        texts = self.texts.join(broadcast_if_small(keys, n_keys), "row_key")
        sets = with_arrow_columns(
            texts, self.similarity.full_sets, ["text"], "shingles array<bigint>"
        )
        sets, n_sets = materialize_with_metrics(sets.select("set_id", "shingles"))
        return (
            sets if n_sets == n_keys else materialize(sets.dropDuplicates(["set_id"]))
        )


def _filter_pairs(
    pairs: DataFrame, predicate: Callable, input_cols: list[str]
) -> DataFrame:
    return (
        with_arrow_columns(pairs, predicate, input_cols, "passes boolean")
        .filter("passes")
        .select("a", "b")
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each pair to the columns of both its sets, prefixed with ``a_`` and ``b_``.

    These are plain joins against a materialized table, so adaptive query execution can split the
    skewed partitions caused by a set that appears in many pairs.
    """
    for side in "ba":
        col_names = [
            side if name == "set_id" else f"{side}_{name}" for name in sets.columns
        ]
        pairs = pairs.join(sets.toDF(*col_names), side)
    return pairs
