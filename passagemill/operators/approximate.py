"""Approximate nearest-neighbour search that scans only the relevant index cells for each question.

Each question first probes its nearest cells. The k-th best score from that pass bounds the search
radius, and a second pass probes the other cells within that radius. A question close to indexed
content therefore probes few cells, while an outlier probes as many as needed.
"""

from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.functions.matrices import to_matrix
from passagemill.functions.scoring import exact_candidates, rough_candidates
from passagemill.functions.vectors import fingerprint
from passagemill.operators.blocks import RoutedProbes
from passagemill.operators.cells import (
    Cells,
    assign_cells,
    compute_cell_stats,
    probe_cells,
    probe_additional_cells,
)
from passagemill.operators.clustering import train_index_cells
from passagemill.operators.ranking import top_per_group
from passagemill.operators.search import (
    CANDIDATES_PER_HIT,
    TOP_K,
    exact_search,
    hit_id,
    lookup_chunks,
    filter_valid_vectors,
)
from passagemill.settings import BROADCAST_LIMIT
from passagemill.sources.storage import materialize

MIN_PROBES = 2

# See `probe_additional_cells`. This gives 95% recall even on vectors with no cluster structure.
DEFAULT_REACH = 0.4


class CellSearch:
    """Reusable approximate search over a fixed set of index entries.

    ``entries`` holds ``key``, a valid ``embedding``, ``cell_id`` and ``cell_cosine``. Pass
    precomputed ``cell_stats`` to avoid reading the entries until a search needs them.
    """

    candidates_per_hit = CANDIDATES_PER_HIT
    pick_candidates = staticmethod(rough_candidates)

    def __init__(
        self,
        entries: DataFrame,
        cells: Cells,
        key: Sequence[str] = ("chunk_id",),
        cell_stats: pa.Table | None = None,
        min_probes: int = MIN_PROBES,
        reach: float = DEFAULT_REACH,
    ):
        cell_stats = (
            compute_cell_stats(entries) if cell_stats is None else cell_stats
        ).sort_by("cell_id")
        self.entries = entries
        self.key = key
        self.min_probes = min_probes
        self.reach = reach
        self.dim = cells.centroids.shape[1]
        self.cells = cells.subset(np.isin(cells.ids, cell_stats["cell_id"]))
        self.min_cosines = cell_stats["min_cosine"].to_numpy()
        self.n_entries = int(cell_stats["n_rows"].to_numpy().sum())

    @classmethod
    def over(
        cls, chunks: DataFrame, dim: int, key: Sequence[str], k: int, **options
    ) -> Self:
        """Train and build a cell index on ``chunks``, for searches of up to ``k`` hits.

        Among duplicate vectors, only the ``k`` highest keys are kept, since a search cannot return
        more. Duplicates are identified by the ``vector`` and ``copy_no`` columns of the entries.
        """
        vector_hash = fingerprint(F.col("embedding")).alias("vector")
        valid_rows = filter_valid_vectors(chunks, dim).select(
            *key, "embedding", vector_hash
        )
        capped_rows = top_per_group(
            valid_rows, ["vector"], [F.desc(name) for name in key], k, "copy_no"
        )
        cells = train_index_cells(chunks, dim)
        return cls(materialize(assign_cells(capped_rows, cells)), cells, key, **options)

    @property
    def hit_id_type(self) -> str:
        """The SQL type of this index's `hit_id`."""
        return self.entries.select(hit_id(self.key)).schema[0].dataType.simpleString()

    def candidates(
        self, questions: DataFrame, question_key: Sequence[str], k: int | Column = TOP_K
    ) -> DataFrame:
        """Return the top ``2 * k`` entries per valid question by single-precision ``rough_score``."""
        queries = filter_valid_vectors(questions, self.dim).select(
            *question_key, "embedding", F.lit(k).alias("_k")
        )
        queries = queries.filter("_k > 0").withColumn("_floor", F.lit(-np.inf))
        initial_probes = RoutedProbes(
            probe_cells(queries, self.cells, self.min_probes), "cell_id", F.max("_k")
        )
        (largest_k,) = initial_probes.measures

        def select_top(scored: DataFrame) -> DataFrame:
            order = [F.desc(name) for name in ("rough_score", *self.key)]
            limit = F.col("_k").cast("bigint") * self.candidates_per_hit
            max_limit = (largest_k or 1) * self.candidates_per_hit
            return top_per_group(
                scored, question_key, order, limit, "_place", max_limit
            ).drop("_place")

        hits_agg = F.collect_list(
            F.struct("score", "rough_score", "cell_id", *self.key)
        )
        hit_lists = select_top(self._scan(initial_probes, question_key)).groupBy(
            *question_key
        )
        hit_lists = hit_lists.agg(F.sort_array(hits_agg, asc=False).alias("_found"))
        kth_score = F.coalesce(
            F.try_element_at("_found.score", F.col("_k").cast("int")), "_floor"
        )
        with_threshold = initial_probes.table.join(
            hit_lists, [*question_key], "left"
        ).withColumn("_floor", kth_score)
        rerouted = probe_additional_cells(
            with_threshold, self.cells, self.min_cosines, F.col("_floor"), self.reach
        )
        additional_probes = RoutedProbes(rerouted, "cell_id")

        initial_hits = additional_probes.table.select(
            *question_key, "_k", F.inline("_found")
        )
        return select_top(
            initial_hits.unionByName(self._scan(additional_probes, question_key))
        )

    def search(
        self, questions: DataFrame, question_key: Sequence[str], k: int | Column = TOP_K
    ) -> DataFrame:
        """Rerank `candidates` by exact cosine and return the top ``k``, or all if there are fewer.

        Each hit has both keys, ``hit_rank``, ``cell_id`` and the cosine similarity as ``score``.
        """
        order = [F.desc(name) for name in ("score", *self.key)]
        candidates = self.candidates(questions, question_key, k)
        hits = top_per_group(candidates, question_key, order, F.col("_k"), "hit_rank")
        return hits.select(*question_key, "hit_rank", *self.key, "cell_id", "score")

    def passages(
        self, questions: DataFrame, question_key: Sequence[str], k: int | Column = TOP_K
    ) -> DataFrame:
        """Run `search` and add the ``chunk`` text to each hit."""
        hits = self.search(questions, question_key, k)
        return lookup_chunks(hits, self.entries, self.key, self.n_entries).drop(
            "cell_id"
        )

    def _scan(self, probes: RoutedProbes, question_key: Sequence[str]) -> DataFrame:
        """Return each probed block's candidates that score at least their question's ``_floor``."""
        query_cols = [*question_key, "_k"]
        entry_cols = [*self.key, "cell_id"]
        score_schema = StructType.fromDDL("score double, rough_score double")
        output_cols = [*query_cols, *entry_cols, *score_schema.names]
        tie_order = [(name, "descending") for name in self.key]
        pick_candidates = self.pick_candidates
        candidates_per_hit = self.candidates_per_hit

        def select_block_candidates(
            probe_block: pa.Table, row_block: pa.Table
        ) -> pa.Table:
            row_block = row_block.sort_by(tie_order)
            vectors = (
                to_matrix(block["embedding"]) for block in (probe_block, row_block)
            )
            limits = probe_block["_k"].to_numpy().astype(np.int64) * candidates_per_hit
            pairs, rough_scores = pick_candidates(
                *vectors, limits, probe_block["_floor"].to_numpy()
            )
            columns = probe_block.select(query_cols).take(pairs.question).columns
            columns += row_block.select(entry_cols).take(pairs.row).columns
            return pa.table(
                [*columns, pairs.score, rough_scores.astype(np.float64)], output_cols
            )

        rows = self.entries.select(*entry_cols, "embedding")
        fields = [
            *probes.table.select(*query_cols).schema,
            *rows.drop("embedding").schema,
            *score_schema,
        ]
        schema = StructType(fields).toNullable()
        return probes.join(
            [*query_cols, "_floor", "embedding"],
            rows,
            select_block_candidates,
            schema,
            8 * self.dim,
        )


class ExactCellSearch(CellSearch):
    """Returns the same rows as `exact_search`, including ties, when ``reach`` is 1."""

    candidates_per_hit = 1
    pick_candidates = staticmethod(exact_candidates)


def bulk_exact_search(
    questions: DataFrame,
    chunks: DataFrame,
    dim: int,
    question_key: Sequence[str],
    chunk_key: Sequence[str] = ("chunk_id",),
    k: int | Column = TOP_K,
) -> DataFrame:
    """Run the equivalent of `exact_search` when both the question log and the chunks may be large.

    Questions that fit the broadcast limit need one pass over the chunks. Beyond that, each would be
    shuffled many times, so the chunks are indexed and cells that provably hold no hit are pruned.
    """
    largest_k_expr = F.greatest(F.max(F.lit(k)), F.lit(1))
    n_questions, largest_k = questions.agg(F.count("*"), largest_k_expr).first()
    if n_questions <= BROADCAST_LIMIT.rows(questions.sparkSession, 8 * dim):
        keys = {"question_key": question_key, "chunk_key": chunk_key}
        return exact_search(questions, chunks, dim, **keys, k=k, largest_k=largest_k)
    searcher = ExactCellSearch.over(chunks, dim, chunk_key, largest_k, reach=1)
    return searcher.search(questions, question_key, k).drop("cell_id")
