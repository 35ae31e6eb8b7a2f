"""Tests for job scalability on large and skewed tables."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.operators import keywords
from passagemill.operators.approximate import bulk_exact_search
from passagemill.operators.blocks import block_join
from passagemill.operators.cells import collect_cells
from passagemill.operators.clustering import recommend_cell_count
from passagemill.operators.joins import salted_join
from passagemill.operators.ranking import with_exclusive_prefix_sum
from passagemill.operators.search import (
    exact_search,
    lookup_chunks,
    search_distinct_vectors,
)
from passagemill.plans import chat, corpus, embedding, indexing, search, vectors
from passagemill.sources.tables import read_table
from tests.plan_checks import (
    check_ann_search,
    check_indexed_chat,
    check_neighbour_graph,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    run_sql,
    settings,
    generate_clustered_vectors,
    collect_sorted_tuples,
    create_vector_df,
)
from tests.test_plans_against_sql import PLANS

SQL_BY_PLAN = dict(PLANS)


@pytest.mark.parametrize(
    "plan",
    [
        search.knn_join,
        search.thread_search,
        search.distinct_chunk_search,
        search.snapshot_search,
        search.cell_probe_search,
        search.prefix_recall,
        search.score_distribution,
        search.lookup_chunks,
        chat.rag_chat_replay,
        chat.compare_answers,
        corpus.corpus_chunking,
    ],
)
def test_results_are_unchanged_when_size_limits_are_exceeded(
    spark, awkward_tables, tiny_limits, plan
):
    assert_same_rows(
        plan(spark, awkward_tables).toArrow(),
        run_sql(awkward_tables, SQL_BY_PLAN[plan]),
    )


@pytest.mark.parametrize(
    "check", [check_ann_search, check_indexed_chat, check_neighbour_graph]
)
def test_approximate_plans_work_when_size_limits_are_exceeded(
    spark, awkward_tables, tiny_limits, check
):
    check(spark, awkward_tables)


def test_keyword_filter_falls_back_to_cogroup_above_compiled_set_limit(
    spark, awkward_tables, tiny_limits, monkeypatch
):
    monkeypatch.setattr(keywords, "_MAX_COMPILED_SETS", 2)
    matches_df = corpus.keyword_filter(spark, awkward_tables)
    assert "FlatMapCoGroupsInArrow" in get_executed_plan(matches_df)
    assert_same_rows(
        matches_df.toArrow(),
        run_sql(awkward_tables, SQL_BY_PLAN[corpus.keyword_filter]),
    )


def test_large_query_set_avoids_broadcast_and_cross_join(
    spark, awkward_tables, tiny_limits
):
    plan = get_executed_plan(search.knn_join(spark, awkward_tables))
    assert "FlatMapCoGroupsInArrow" in plan and not re.search(
        "Broadcast|Cartesian", plan
    )


def test_small_query_set_does_not_shuffle_chunks(spark, sample_tables):
    tables = (
        read_table(spark, sample_tables, name)
        for name in ("saved_questions", "chunk_vectors")
    )
    plan = get_executed_plan(exact_search(*tables, 64))
    assert plan.count("Exchange") == 1
    assert re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial.*MapInArrow", plan)
    assert "struct<chunk_id:bigint,embedding:array<float>>" in plan


@pytest.mark.parametrize("on", [None, "cell"])
@pytest.mark.parametrize("n_probes", [50, 330])
def test_work_per_task_stays_bounded_as_broadcast_probes_grow(spark, n_probes, on):
    probes_df = spark.range(n_probes).selectExpr("id", "array(0L, 1L) AS cell")
    rows_df = spark.range(200, numPartitions=2).selectExpr("id", "id % 2 AS cell")
    schema = StructType.fromDDL("probe bigint, task bigint, n_met bigint")

    def count_pairs(probe_block, row_block):
        block_stats = TaskContext.get().partitionId(), row_block.num_rows
        columns = [np.full(probe_block.num_rows, value) for value in block_stats]
        return pa.table([probe_block["id"], *columns], schema.names)

    with settings(spark, {"spark.passagemill.block.maxRows": 50}):
        pair_counts = block_join(
            probes_df, rows_df, count_pairs, schema, row_bytes=8, on=on
        ).toArrow()
    assert (
        np.bincount(pair_counts["probe"], pair_counts["n_met"]).tolist()
        == [200] * n_probes
    )
    assert np.bincount(pair_counts["task"], pair_counts["n_met"]).max() <= 50 * 100


def test_answers_are_unchanged_when_questions_are_split_across_scans(
    spark, sample_tables
):
    with settings(spark, {"spark.passagemill.block.maxRows": 64}):
        answers = chat.compare_answers(spark, sample_tables).toArrow()
    assert_same_rows(answers, run_sql(sample_tables, SQL_BY_PLAN[chat.compare_answers]))


def test_collect_cells_rejects_too_many_centroids(spark, sample_tables, tiny_limits):
    with pytest.raises(ValueError, match="all centroids"):
        collect_cells(read_table(spark, sample_tables, "start_centroids"), 64)


@pytest.mark.parametrize(
    "plan", [corpus.explode_chunks, corpus.keyword_filter, vectors.vector_quantize]
)
def test_row_wise_plans_avoid_python_udfs_and_shuffles(spark, sample_tables, plan):
    assert not re.search(
        "Exchange|Python|Arrow|Join", get_executed_plan(plan(spark, sample_tables))
    )


def test_scan_uses_keyword_predicate_pushdown_and_column_pruning(spark, sample_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(corpus.chunk_ordinal(spark, sample_tables))
    assert "StringContains(text,game), StringContains(text,hardware)" in plan
    assert "ReadSchema: struct<answer_id:bigint,text:string>" in plan


def test_prefix_sum_spans_buckets_and_resets_per_group(spark, tiny_limits):
    positions = [
        -(2**63),
        -70_000,
        -1,
        0,
        65_535,
        65_536,
        *(3**power for power in range(11, 40)),
    ]
    rows = [
        (group, position, i + 1)
        for group in "ab"
        for i, position in enumerate(positions)
    ]
    df = create_df(spark, rows[::-1], "group string, at bigint, amount int")
    prefix_sum_df = with_exclusive_prefix_sum(
        df, F.col("amount"), ["at"], "before", within=["group"]
    )
    assert collect_sorted_tuples(prefix_sum_df) == [
        (*row, row[2] * (row[2] - 1) // 2) for row in rows
    ]


def test_salted_join_preserves_rows_and_balances_skewed_key(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(20_000).groupBy(F.col("id").alias("key")).count()
    conf = {
        "spark.passagemill.block.maxRows": 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, conf):
        joined_df = salted_join(skewed_df, lookup_df, "key", ["id"], "left")
        assert_same_rows(
            joined_df.toArrow(), skewed_df.join(lookup_df, "key", "left").toArrow()
        )
        partition_sizes = dict(
            joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert max(partition_sizes.values()) < 1.3 * 30_000 / len(partition_sizes)


def test_query_vectors_are_deduplicated_before_search(spark):
    query_vectors = [[1.0, 2.0]] * 5 + [[1.0, None, 2.0], None]
    questions_df = create_df(
        spark, list(enumerate(query_vectors)), "no int, embedding array<float>"
    )

    def fake_search(distinct_df):
        assert distinct_df.count() == 3
        return distinct_df.withColumnRenamed("embedding", "searched")

    assert collect_sorted_tuples(
        search_distinct_vectors(questions_df, ["no"], fake_search)
    ) == list(enumerate(query_vectors))


def test_lookup_chunks_uses_skew_join_for_hot_key(spark):
    hits_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS chunk_id"
    )
    chunks_df = spark.range(60_000).selectExpr("id AS chunk_id", "string(id) AS chunk")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, conf):
        assert "skew=true" in get_executed_plan(lookup_chunks(hits_df, chunks_df))


def test_bulk_exact_search_prunes_most_cells_and_preserves_ties(spark, probed_cells):
    chunk_vectors, query_vectors = np.split(
        generate_clustered_vectors(6400, n_topics=8), [6000]
    )
    chunk_vectors = np.vstack(
        [chunk_vectors, 2 * chunk_vectors[:1500], np.tile(query_vectors[0], (1500, 1))]
    )
    query_vectors[-20:] = np.random.default_rng(0).normal(size=(20, 64))
    tables = create_vector_df(spark, query_vectors, "question_id"), create_vector_df(
        spark, chunk_vectors, "chunk_id"
    )
    expected = exact_search(*tables, 64).toArrow()
    conf = {
        "spark.passagemill.broadcast.maxRows": 100,
        "spark.passagemill.block.maxRows": 300,
    }
    with settings(spark, conf):
        assert_same_rows(
            bulk_exact_search(*tables, 64, ["question_id"]).toArrow(), expected
        )
    assert (
        0
        < sum(probed_cells)
        < 0.3 * len(query_vectors) * recommend_cell_count(len(chunk_vectors))
    )


@dataclass(frozen=True)
class TaskIdModel:
    """Fake model whose embeddings and answers contain the calling task's partition ID."""

    name: str = "task-teller"
    dim: int = 2
    batch_size: int = 1000

    def embed_documents(self, texts):
        return [[1, TaskContext.get().partitionId()]] * len(texts)

    embed_queries = embed_documents

    def generate(self, prompts):
        return list(map(str, self.embed_documents(prompts)))


@pytest.mark.parametrize(
    "plan", [chat.generate_answers, embedding.embed_queries, indexing.model_migration]
)
def test_inference_is_distributed_across_tasks_after_small_shuffle(
    spark, sample_tables, plan
):
    result_df = plan(spark, sample_tables, TaskIdModel())
    assert len({str(row[-1]) for row in result_df.collect()}) >= 8
