"""Tests for approximate plans on small, large, unclustered and skewed tables."""

import re

import numpy as np
import pytest

from passagemill.index.loading import append_new
from passagemill.index.store import IndexSpec, VectorIndex
from passagemill.operators.cells import collect_cells
from passagemill.operators.search import get_requested_k
from passagemill.plans.search import build_chunk_index
from passagemill.sources.tables import read_table
from tests import brute_force, plan_checks
from tests.awkward_tables import DATES, START_TIME, write_tables
from tests.brute_force import ReferenceVectorStore, l2_normalize
from tests.support import (
    get_executed_plan,
    read_rows,
    settings,
    generate_clustered_vectors,
    collect_sorted_tuples,
    create_vector_df,
)


@pytest.mark.parametrize(
    "check",
    [
        plan_checks.check_ann_search,
        plan_checks.check_neighbour_graph,
        plan_checks.check_indexed_chat,
        plan_checks.check_daily_index_chat,
        plan_checks.check_capped_chat,
        plan_checks.check_streamed_chat,
        plan_checks.check_streamed_search,
        plan_checks.check_context_growth,
        plan_checks.check_distinct_estimate,
    ],
)
def test_small_tables(spark, any_tables, check):
    check(spark, any_tables)


@pytest.mark.parametrize(
    "check",
    [
        plan_checks.check_ann_search,
        plan_checks.check_neighbour_graph,
        plan_checks.check_indexed_chat,
        plan_checks.check_daily_index_chat,
        plan_checks.check_distinct_estimate,
    ],
)
def test_larger_tables(spark, larger_tables, check):
    check(spark, larger_tables)


@pytest.fixture(scope="module")
def off_topic_tables(spark, larger_tables, tmp_path_factory):
    """Pair the stored vectors with synthetic, out-of-distribution requests and chat turns."""
    vectors = np.random.default_rng(1).normal(size=(500, 64)).tolist()
    columns = ("chunk_id", "exec_date", "chunk", "embedding")
    chunk_rows = [
        tuple(map(row.get, columns))
        for row in read_rows(larger_tables, "chunk_vectors")
    ]
    tables = {
        "chunk_vectors": chunk_rows,
        "search_requests": [
            (i, START_TIME, "", 10, vector) for i, vector in enumerate(vectors)
        ],
        "chat_turns": [
            (i // 4, i % 4, START_TIME, "?", None, vector)
            for i, vector in enumerate(vectors)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("off_topic"), tables)


@pytest.mark.parametrize(
    "check",
    [
        plan_checks.check_ann_search,
        plan_checks.check_indexed_chat,
        plan_checks.check_capped_chat,
        plan_checks.check_streamed_chat,
        plan_checks.check_streamed_search,
        plan_checks.check_context_growth,
    ],
)
def test_recall_for_out_of_distribution_queries(spark, off_topic_tables, check):
    check(spark, off_topic_tables)


def test_recall_for_topics_added_after_centroid_training(spark, tmp_path):
    new_vectors, query_vectors = np.split(
        generate_clustered_vectors(4200, n_topics=100, seed=1), [4000]
    )
    stored_vectors = np.vstack(
        [generate_clustered_vectors(4000, n_topics=12), new_vectors]
    )
    chunks_df = create_vector_df(spark, stored_vectors, "chunk_id")
    spec = IndexSpec(64, quantized=False)
    index = VectorIndex.build(
        str(tmp_path / "index"), spec, chunks_df.filter("chunk_id < 4000")
    )
    initial_centroids = index.cells.centroids
    append_new(index, chunks_df, "late topics")
    assert (index.cells.centroids == initial_centroids).all()

    hits = (
        index.searcher()
        .search(create_vector_df(spark, query_vectors, "no"), ["no"])
        .collect()
    )
    top_k_thresholds = np.sort(
        l2_normalize(query_vectors) @ l2_normalize(stored_vectors).T
    )[:, -10]
    assert sum(
        hit.score >= top_k_thresholds[hit.no] - 1e-6 for hit in hits
    ) >= 0.95 * 10 * len(query_vectors)


def test_selects_twice_k_candidates_with_partial_limit_before_shuffle(
    spark, sample_tables
):
    requests_df = create_vector_df(
        spark, np.random.default_rng(0).normal(size=(30, 64)), "topn"
    )
    candidates_df = build_chunk_index(spark, sample_tables).candidates(
        requests_df, ["topn"], get_requested_k()
    )
    plan = get_executed_plan(candidates_df)
    assert (
        re.search("WindowGroupLimit.*58, Partial", plan)
        and "ArrowEvalPython" not in plan
    )
    assert collect_sorted_tuples(candidates_df.groupBy("topn").count()) == [
        (k, 2 * k) for k in range(1, 30)
    ]


def test_tiled_search_recall_with_unclustered_vectors_and_cell_skew(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(6300, 64)).tolist()
    chunk_rows = [
        (i, DATES[0], str(i), vectors[i if i % 3 else 0]) for i in range(6000)
    ]
    request_rows = [
        (i, START_TIME, "", 10, vectors[i if i % 3 else 0]) for i in range(6000, 6300)
    ]
    data_dir = write_tables(
        tmp_path, {"chunk_vectors": chunk_rows, "search_requests": request_rows}
    )
    limits = {
        "spark.passagemill.broadcast.maxRows": 1500,
        "spark.passagemill.block.maxRows": 200,
    }
    with settings(spark, limits):
        plan_checks.check_ann_search(spark, data_dir)


def test_search_probes_more_cells_until_it_has_enough_candidates(
    spark, awkward_tables, tmp_path
):
    cells = collect_cells(read_table(spark, awkward_tables, "start_centroids"), 64)
    chunks_df = read_table(spark, awkward_tables, "chunk_vectors")
    index = VectorIndex.build(
        str(tmp_path / "index"), IndexSpec(64, quantized=False), chunks_df, cells
    )
    requests_df = read_table(spark, awkward_tables, "search_requests").dropDuplicates(
        ["request_id"]
    )
    hits_df = index.searcher(min_probes=1).search(
        requests_df, ["request_id"], get_requested_k()
    )
    hits_by_request = plan_checks.group_hits_by_key(
        hits_df.toArrow().to_pylist(), "request_id", "chunk_id"
    )
    brute_force.check_request_hits(
        awkward_tables, ReferenceVectorStore(awkward_tables), hits_by_request
    )
