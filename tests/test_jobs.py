"""Tests for batch job failure recovery, restarts and reruns."""

from datetime import date, datetime

import pytest

from passagemill.index.loading import LoadReport, sync_index
from passagemill.index.rebuilding import compact, migrate
from passagemill.index.store import VectorIndex
from passagemill.jobs import embedding
from passagemill.jobs.checkpoint import EmbeddingCheckpoint, IncompleteCheckpoint
from passagemill.jobs.corpus import CorpusTable
from passagemill.jobs.embedding import (
    Recipe,
    SnapshotReport,
    TrialReport,
    open_snapshots,
)
from passagemill.jobs.indexing import quarantine_invalid, refresh
from passagemill.models.embedding import HashingEmbedder
from passagemill.operators.inference import ModelMismatch
from passagemill.plans.corpus_sql import MERGED_ANSWERS
from passagemill.sources.tables import SCHEMAS, read_table
from tests.doubles import FailingEmbedder
from tests.support import (
    assert_same_rows,
    inject_task_failure,
    get_file_mtimes,
    create_df,
    run_sql,
    collect_sorted_tuples,
)

CORPUS_SCHEMA = "answer_id bigint, text string"
DAYS = [date(2025, 1, day) for day in range(1, 5)]
FAIL_ON_EMBED_RECIPE = Recipe(FailingEmbedder())


@pytest.fixture
def answers(spark):
    return create_df(
        spark,
        [(1, "game hardware" + "!" * 600), (2, "old game hardware"), (3, "soup")],
        CORPUS_SCHEMA,
    )


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "output")


def test_daily_refresh_resumes_between_stages_without_reembedding(spark, answers, root):
    snapshots_path = f"{root}/snapshots"
    index_path = f"{root}/index"
    report = embedding.write_snapshot(
        answers, open_snapshots(spark, snapshots_path), DAYS[0]
    )
    assert report == SnapshotReport(n_kept_answers=2, n_chunks=3)
    assert refresh(
        answers, DAYS[0], snapshots_path, index_path, FAIL_ON_EMBED_RECIPE
    ) == LoadReport(3, 2, 0, 1)

    mtimes_before = get_file_mtimes(root)
    assert refresh(
        answers, DAYS[0], snapshots_path, index_path, FAIL_ON_EMBED_RECIPE
    ) == LoadReport(3, 0, 2, 1)
    with pytest.raises(ModelMismatch):
        refresh(
            answers,
            DAYS[1],
            snapshots_path,
            index_path,
            Recipe(FailingEmbedder(name="another")),
        )
    assert get_file_mtimes(root) == mtimes_before


def test_daily_refresh_output_can_be_synced_compacted_and_migrated(spark, root):
    duplicates_df = create_df(
        spark, [(1, "game hardware"), (2, "game hardware")], CORPUS_SCHEMA
    )
    refresh(duplicates_df, DAYS[0], f"{root}/snapshots", f"{root}/index")
    daily_index = VectorIndex.open(spark, f"{root}/index")
    snapshot_df = open_snapshots(spark, f"{root}/snapshots").read(DAYS[0])
    assert (
        sync_index(f"{root}/mirror", daily_index.spec, snapshot_df, DAYS[0]).n_inserted
        == 2
    )

    compacted_index = compact(daily_index.rows(), f"{root}/lean", daily_index.spec)
    migrated_index, _ = migrate(
        daily_index.rows(),
        f"{root}/new",
        HashingEmbedder(dim=8, name="new"),
        daily_index.spec.key,
    )
    for index in (compacted_index, migrated_index):
        assert collect_sorted_tuples(index.entries(), *daily_index.spec.key) == [
            (2, 0, "game hardware")
        ]
        assert len(index.entries().first().em) == index.spec.dim


def test_incomplete_snapshot_is_not_indexed(spark, answers, root):
    snapshots_path = f"{root}/snapshots"
    index_path = f"{root}/index"
    with pytest.raises(Exception, match="the model was called"):
        refresh(
            answers,
            DAYS[0],
            snapshots_path,
            index_path,
            Recipe(FailingEmbedder(refuses="old")),
        )
    assert open_snapshots(
        spark, snapshots_path
    ).dates() == [] and not VectorIndex.exists(spark, index_path)
    assert refresh(answers, DAYS[0], snapshots_path, index_path).n_added == 2


def test_model_failure_on_rerun_preserves_existing_snapshot(spark, answers, root):
    snapshots = open_snapshots(spark, root)
    embedding.write_snapshot(answers, snapshots, DAYS[0])
    original_rows = collect_sorted_tuples(snapshots.read(DAYS[0]))
    with pytest.raises(Exception, match="the model was called"):
        embedding.write_snapshot(
            answers, snapshots, DAYS[0], Recipe(FailingEmbedder(refuses="old"))
        )
    assert (
        snapshots.dates() == [DAYS[0]]
        and collect_sorted_tuples(snapshots.read(DAYS[0])) == original_rows
    )


def test_incremental_embedding_reuses_existing_embeddings(spark, answers, root):
    embedding.write_snapshot(answers, open_snapshots(spark, root), DAYS[0])
    current_df = create_df(
        spark, [(7, "old game hardware"), (8, "new game hardware")], CORPUS_SCHEMA
    )
    embedded_df = embedding.embed_incrementally(
        current_df, root, *DAYS[:2], Recipe(FailingEmbedder(refuses="old"))
    )
    assert collect_sorted_tuples(embedded_df, "answer_id", "reused") == [
        (7, True),
        (8, False),
    ]
    with pytest.raises(ModelMismatch):
        embedding.embed_incrementally(
            current_df, root, *DAYS[1:3], Recipe(HashingEmbedder(name="new"))
        )


def test_backfill_skips_completed_dates_and_marks_empty_dates_complete(spark, root):
    def make_update(update_id, changed_at, text):
        return (update_id, 1, None, text, None, text is None, changed_at)

    updates = [
        make_update(1, datetime(2025, 1, 2, 5), "game hardware 2"),
        make_update(2, datetime(2025, 1, 4), None),
    ]
    inputs = create_df(spark, [(1, "game hardware")], CORPUS_SCHEMA), create_df(
        spark, updates, SCHEMAS["answer_updates"]
    )
    store = open_snapshots(spark, root)
    assert embedding.backfill(*inputs, store, DAYS[1], DAYS[1]) == [DAYS[1]]
    mtimes_before = get_file_mtimes(store.path(DAYS[1]))
    written_dates = embedding.backfill(
        *inputs, store, DAYS[0], DAYS[3], dates_per_pass=2
    )
    assert (
        written_dates == [DAYS[0], *DAYS[2:]]
        and get_file_mtimes(store.path(DAYS[1])) == mtimes_before
    )
    assert (
        embedding.backfill(*inputs, store, DAYS[0], DAYS[3], FAIL_ON_EMBED_RECIPE) == []
    )
    expected_chunks = ["game hardware", "game hardware", "game hardware 2"]
    assert collect_sorted_tuples(store.read_all(), "exec_date", "chunk") == list(
        zip(DAYS, expected_chunks)
    )


def test_checkpoint_loads_only_when_complete_and_skips_reembedding(
    spark, answers, root
):
    failing_checkpoint = EmbeddingCheckpoint(
        spark, root, Recipe(FailingEmbedder(refuses="old")), n_slices=3
    )
    with pytest.raises(Exception, match="the model was called"):
        failing_checkpoint.fill(answers)
    with pytest.raises(IncompleteCheckpoint):
        failing_checkpoint.load()

    EmbeddingCheckpoint(spark, root, n_slices=3).fill(answers.limit(0))
    reloaded_df = EmbeddingCheckpoint(
        spark, root, FAIL_ON_EMBED_RECIPE, n_slices=3
    ).load_or_embed(answers)
    assert collect_sorted_tuples(reloaded_df) == collect_sorted_tuples(
        Recipe().embed(answers)
    )
    with pytest.raises(ValueError, match="was begun with"):
        EmbeddingCheckpoint(spark, root, Recipe(HashingEmbedder(dim=8)), n_slices=3)


def test_embed_sample_reports_counts(answers):
    embedded_df, report = embedding.embed_sample(
        answers, HashingEmbedder(), fraction=1.0
    )
    assert report == TrialReport(n_answers=3, n_sampled=3, n_chunks=4)
    assert [len(row.embedding) for row in embedded_df.collect()] == [5] * 4


def test_merge_handles_out_of_order_updates_and_task_failure(
    spark, awkward_tables, root
):
    answers_df = read_table(spark, awkward_tables, "answers")
    updates_df = read_table(spark, awkward_tables, "answer_updates")
    corpus = CorpusTable(spark, root)
    for predicate in ("day(changed_at) > 4", "day(changed_at) <= 4", "NOT is_deleted"):
        corpus.merge(updates_df.filter(predicate), answers_df)
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus.merge(inject_task_failure(updates_df, "NOT is_deleted", "text"))
    expected = run_sql(awkward_tables, MERGED_ANSWERS)
    assert_same_rows(corpus.read().toArrow(), expected)
    embedding_input_df = embedding.read_corpus(spark, corpus.current_path()).dropna()
    assert embedding_input_df.count() == expected.num_rows - expected["text"].null_count


def test_invalid_vectors_are_quarantined_with_their_status(spark, root):
    vectors_df = create_df(
        spark, [(1, [3.0, 4.0]), (2, [1.0])], "chunk_id bigint, embedding array<float>"
    )
    assert collect_sorted_tuples(quarantine_invalid(vectors_df, 2, root), "norm") == [
        (None,),
        (5.0,),
    ]
    assert collect_sorted_tuples(spark.read.parquet(root), "embedding", "status") == [
        ([1.0], "wrong_dimension")
    ]
