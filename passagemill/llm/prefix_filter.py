"""Generate candidate pairs, without false negatives, among sets that overlap but may not match.

Shingles are ordered from rarest to most frequent. The overlap of two sets is bounded by the length
of each set's suffix, starting at their first shared shingle (Xiao, Wang, Lin and Yu, WWW 2008).
Each shingle of a set therefore has a ``reach``: the size of the largest set that could still match
from that position. Boilerplate sorts last, where the reach is too small for any match unless the
set consists almost entirely of boilerplate.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagemill.operators.joins import salted_join
from passagemill.sources.storage import materialize, materialize_with_metrics

_POSTING_COLUMNS = ("reach", "size", "set_id", "label")


class PrefixFilter:
    """An inverted index of the shingles that could be the first one shared by a matching pair.

    Each posting has the columns ``shingle``, ``set_id``, ``size`` and ``reach``.
    """

    def __init__(self, sets: DataFrame, percent: int):
        """Build the index from ``sets``, a materialized table of ``set_id`` and ``shingles``."""
        size = F.size("shingles").cast("bigint").alias("size")
        sets_with_size = sets.select("set_id", "shingles", size)
        elements = sets_with_size.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles, _, self.longest_list = materialize_with_metrics(
            elements.groupBy("shingle").count().filter("count > 1"), F.max("count")
        )
        by_frequency_desc = F.sort_array(
            F.collect_list(F.struct("count", "shingle")), asc=False
        )
        suffix_length = F.col("place").cast("bigint") + 1
        reach = F.floor(suffix_length * (100 + percent) / percent) - F.col("size")
        self.postings = materialize(
            self._join(elements, shared_shingles, "set_id")
            .groupBy("set_id", "size")
            .agg(by_frequency_desc["shingle"].alias("shingles"))
            .select(
                "set_id", "size", F.posexplode("shingles").alias("place", "shingle")
            )
            .filter(100 * suffix_length >= percent * F.col("size"))
            .select("shingle", "set_id", "size", reach.alias("reach"))
        )

    def propose(
        self, add_labels: Callable[[DataFrame], DataFrame]
    ) -> Iterator[DataFrame]:
        """Yield batches of candidate pairs (``a``, ``b``) covering every cross-component match.

        ``add_labels`` adds each set's current component ``label``, so verify each batch before
        requesting the next. The first batch pairs each posting only with its shingle's hub (the
        posting with the largest reach), which resolves clusters of near duplicates. The second
        contains the pairs that are still in different components and pass the size filter.
        """
        posting, hub = F.col("posting"), F.col("hub")
        yield _pairs(self._unsettled(add_labels(self.postings)), posting, hub)

        is_cross_component = posting["label"] != hub["label"]
        non_hubs = self._unsettled(add_labels(self.postings)).filter(
            posting["set_id"] != hub["set_id"]
        )
        non_hubs, _, n_cross_component = materialize_with_metrics(
            non_hubs, F.count_if(is_cross_component)
        )
        if n_cross_component:
            yield self._across_components(non_hubs)

    def _across_components(self, postings: DataFrame) -> DataFrame:
        """Pair the components in each posting list, then expand those that pass the size filter.

        This avoids self-joining a cluster of near duplicates, whichever component contains the hub.
        The larger of two components is expanded last, so its members are distributed across tasks.
        """
        members = postings.select(
            F.struct("shingle", "posting.label").alias("part"), "posting"
        )
        component_stats = materialize(
            members.groupBy("part").agg(
                F.count("*").alias("n_sets"),
                F.min("posting.size").alias("size"),
                F.max("posting.reach").alias("reach"),
            )
        )
        summary = F.struct("n_sets", "part", "size", "reach")
        sides = (
            component_stats.select("part.shingle", summary.alias(side))
            for side in ("few", "many")
        )
        posting, smaller, larger = map(F.col, ("posting", "few", "many"))
        component_pairs = self._join(*sides, "few").filter(
            (smaller < larger) & _passes_size_filter(smaller, larger)
        )

        probes = (
            self._join(
                members,
                component_pairs.select("few.part", "many"),
                "posting",
                on="part",
            )
            .filter(_passes_size_filter(posting, larger))
            .select("many.part", posting.alias("caller"))
        )
        return _pairs(
            self._join(members, probes, "posting", on="part"), posting, F.col("caller")
        )

    def _unsettled(self, postings: DataFrame) -> DataFrame:
        """Return the postings that could still merge two components, with their list's ``hub``."""
        list_stats = (
            postings.groupBy("shingle")
            .agg(
                F.max(F.struct(*_POSTING_COLUMNS)).alias("hub"),
                F.min("size").alias("smallest"),
                (F.min("label") < F.max("label")).alias("is_split"),
            )
            .filter("is_split")
        )
        joined = self._join(postings, list_stats, "set_id")
        candidates = joined.filter("reach >= smallest AND size <= hub.reach")
        return candidates.select(
            "shingle", "hub", F.struct(*_POSTING_COLUMNS).alias("posting")
        )

    def _join(
        self, rows: DataFrame, lookup: DataFrame, salt_col: str, on: str = "shingle"
    ) -> DataFrame:
        return salted_join(rows, lookup, on, [salt_col], max_key_rows=self.longest_list)


def _passes_size_filter(one: Column, other: Column) -> Column:
    return (one["size"] <= other["reach"]) & (other["size"] <= one["reach"])


def _pairs(rows: DataFrame, one: Column, other: Column) -> DataFrame:
    set_ids = one["set_id"], other["set_id"]
    candidates = rows.filter(
        _passes_size_filter(one, other) & (one["label"] != other["label"])
    )
    return candidates.select(
        F.least(*set_ids).alias("a"), F.greatest(*set_ids).alias("b")
    ).distinct()
