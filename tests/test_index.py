import math
import re
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from passagemill.index import loading, rebuilding
from passagemill.index.loading import LoadReport, SyncReport
from passagemill.index.store import IndexSpec, VectorIndex
from passagemill.jobs.indexing import update_index
from passagemill.jobs.retrieval import embed_for_index
from passagemill.models.embedding import HashingEmbedder
from passagemill.operators.cells import Cells
from passagemill.operators.inference import ModelMismatch, embed_chunks
from passagemill.plans.indexing import index_recluster
from passagemill.sources.storage import materialize, write_parquet
from tests.brute_force import ReferenceVectorStore, l2_normalize
from tests.support import (
    create_arrow_table,
    get_executed_plan,
    inject_task_failure,
    get_file_mtimes,
    create_df,
    read_rows,
    generate_clustered_vectors,
    collect_sorted_tuples,
    create_vector_df,
)

CHUNKS_SCHEMA = "chunk_id bigint, chunk string, embedding array<float>"
AXIS_ALIGNED_CELLS = Cells(np.array([10, 20]), np.eye(2))
EAST, NORTH = [1.0, 0.0], [0.0, 1.0]


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "index")


def test_load_report_accounts_for_every_row(spark, path):
    first_df = create_df(
        spark,
        [(1, "a", EAST), (2, "a", NORTH), (3, "b", None), (4, "c", [1e-9, 0])],
        CHUNKS_SCHEMA,
    )
    second_df = create_df(spark, [(5, "a", EAST), (6, "b", [-0.5, 2.0])], CHUNKS_SCHEMA)
    index = VectorIndex.open_or_create(
        path, IndexSpec(2, key=("chunk",)), first_df, AXIS_ALIGNED_CELLS
    )
    assert loading.append_new(index, first_df, "first", ["chunk_id"]) == LoadReport(
        4, 1, 1, 2
    )
    assert loading.append_new(index, second_df, "second", ["chunk_id"]) == LoadReport(
        2, 1, 1, 0
    )

    mtimes_before = get_file_mtimes(path)
    assert loading.append_new(index, first_df, "first", ["chunk_id"]) == LoadReport(
        4, 0, 2, 2
    )
    assert get_file_mtimes(path) == mtimes_before
    assert collect_sorted_tuples(index.entries(), "chunk_id", "em") == [
        (2, NORTH),
        (6, [-0.49999, 2.0]),
    ]
    rejected = collect_sorted_tuples(index.rejected(), "chunk_id", "reason")
    assert rejected == [(3, "null_vector"), (4, "zero_quantized")]


def test_failed_load_resumes_without_data_loss_or_duplicates(spark, path):
    chunks_df = create_df(spark, [(i, "x", [1.0, i]) for i in range(40)], CHUNKS_SCHEMA)
    index = VectorIndex.open_or_create(path, IndexSpec(2), chunks_df)
    loading.append_new(index, chunks_df.filter("chunk_id < 10"), "start")
    with pytest.raises(Exception, match="stopped on purpose"):
        loading.append_new(
            index, inject_task_failure(chunks_df, "chunk_id = 39", "chunk"), "rest"
        )
    assert index.entries().count() == 10
    loading.append_new(VectorIndex.open(spark, path), chunks_df, "rest")
    assert collect_sorted_tuples(index.entries(), "chunk_id") == [
        (i,) for i in range(40)
    ]


def test_overwritten_snapshot_is_reloaded(spark, tmp_path):
    snapshot_path = str(tmp_path / "snapshot.parquet")
    for chunk_id in (1, 2):
        pq.write_table(
            create_arrow_table([(chunk_id, "x", EAST)], CHUNKS_SCHEMA), snapshot_path
        )
        assert (
            update_index(spark, snapshot_path, str(tmp_path), "index", 2).n_added == 1
        )


def test_snapshot_without_ids_is_keyed_by_text(spark, tmp_path):
    chunks_df = create_df(
        spark, [(1, "a", EAST), (2, "a", EAST), (3, "b", NORTH)], CHUNKS_SCHEMA
    )
    write_parquet(chunks_df.drop("chunk_id"), f"{tmp_path}/snapshot")
    report = update_index(spark, f"{tmp_path}/snapshot", str(tmp_path), "index", 2)
    assert report == LoadReport(3, 2, 1, 0)


def test_building_existing_index_is_noop(spark, path):
    chunks_df = create_df(
        spark, [(1, "a", EAST), (2, "b", NORTH), (3, "c", [])], CHUNKS_SCHEMA
    )
    _, n_skipped = rebuilding.build_index(
        path, IndexSpec(2), chunks_df, AXIS_ALIGNED_CELLS
    )
    mtimes_before = get_file_mtimes(path)
    index = VectorIndex.build(
        path, IndexSpec(2), chunks_df.limit(1), AXIS_ALIGNED_CELLS.subset(np.array([0]))
    )
    assert n_skipped == 1 and get_file_mtimes(path) == mtimes_before
    assert index.cells.ids.tolist() == [10, 20]

    cell_df = index.entries().filter("cell_id = 20").select("chunk")
    assert collect_sorted_tuples(cell_df) == [("b",)]
    assert "PartitionFilters: [isnotnull(cell_id" in get_executed_plan(cell_df)


def test_large_index_search_reads_only_probed_cells(spark, path, tiny_limits):
    chunks_df = create_df(
        spark, [(i, str(i), [i % 2, 1 - i % 2]) for i in range(80)], CHUNKS_SCHEMA
    )
    searcher = VectorIndex.build(
        path, IndexSpec(2), chunks_df, AXIS_ALIGNED_CELLS
    ).searcher(min_probes=1)
    for unprobed_file in Path(path).rglob("cell_id=20/*.parquet"):
        unprobed_file.write_text("made unreadable for the test")
    query_df = create_df(spark, [(0, EAST)], "question_id int, embedding array<float>")
    assert collect_sorted_tuples(
        searcher.passages(query_df, ["question_id"], k=2), "chunk"
    ) == [("77",), ("79",)]


def test_failed_build_is_not_committed(spark, path):
    chunks_df = create_df(spark, [(1, "a", EAST), (2, "b", NORTH)], CHUNKS_SCHEMA)
    with pytest.raises(Exception, match="stopped on purpose"):
        VectorIndex.build(
            path, IndexSpec(2), inject_task_failure(chunks_df, "chunk_id = 2", "chunk")
        )
    assert Path(path).exists() and not VectorIndex.exists(spark, path)
    assert VectorIndex.build(path, IndexSpec(2), chunks_df).entries().count() == 2


def test_sync_reports_each_change_type_and_recovers_from_failure(spark, path):
    spec = IndexSpec(2, key=("chunk",))
    dates = [date(2025, 1, day) for day in (1, 2, 3)]
    first_df = create_df(
        spark, [(1, "same", EAST), (2, "moves", EAST), (3, "goes", EAST)], CHUNKS_SCHEMA
    )
    second_df = create_df(
        spark,
        [(4, "same", EAST), (5, "moves", NORTH), (6, "comes", EAST)],
        CHUNKS_SCHEMA,
    )
    assert loading.sync_index(path, spec, first_df, dates[0]) == SyncReport(3, 0, 0)
    with pytest.raises(Exception, match="stopped on purpose"):
        loading.sync_index(
            path,
            spec,
            inject_task_failure(second_df, "chunk_id = 6", "chunk"),
            dates[1],
        )
    assert collect_sorted_tuples(
        VectorIndex.open(spark, path).entries(), "chunk_id"
    ) == [(1,), (2,), (3,)]

    assert loading.sync_index(path, spec, second_df, dates[1]) == SyncReport(1, 1, 1)
    assert loading.sync_index(path, spec, second_df, dates[1]) == SyncReport()
    assert (
        loading.sync_index(
            path, spec, create_df(spark, [(7, "bad", None)], CHUNKS_SCHEMA), dates[2]
        )
        == SyncReport()
    )
    entries_df = VectorIndex.open(spark, path).entries()
    assert collect_sorted_tuples(
        entries_df, "chunk", "inserted_date", "changed_date"
    ) == [
        ("comes", dates[1], dates[1]),
        ("moves", dates[0], dates[1]),
        ("same", dates[0], dates[0]),
    ]


def test_migrated_index_rejects_model_and_dimension_mismatches(spark, path):
    model = HashingEmbedder(dim=8, name="new")
    source_df = create_df(
        spark, [(1, "a", None), (2, "a", EAST), (3, "?!", EAST)], CHUNKS_SCHEMA
    )
    index, n_skipped = rebuilding.migrate(source_df, path, model)
    assert n_skipped == 1 and collect_sorted_tuples(index.entries(), "chunk_id") == [
        (2,)
    ]
    for spec in (IndexSpec(8, "old"), IndexSpec(2, "new")):
        with pytest.raises(ModelMismatch):
            VectorIndex.open_or_create(path, spec, source_df)
    with pytest.raises(ModelMismatch):
        embed_for_index(
            source_df.withColumn("question", F.col("chunk")),
            index,
            HashingEmbedder(dim=8),
        )
    with pytest.raises(ModelMismatch):
        loading.append_new(
            index, embed_chunks(source_df, HashingEmbedder(dim=8)), "other model"
        )


def test_search_returns_only_latest_version_of_upserted_entry(spark, path):
    spec = IndexSpec(2, key=("chunk",), version=("chunk_id",))
    batches = [
        [(1, "a", EAST), (2, "b", [1.0, 1.0])],
        [(5, "a", NORTH)],
        [(3, "a", EAST)],
    ]
    for batch_id, batch in enumerate(batches):
        batch_df = create_df(spark, batch, CHUNKS_SCHEMA)
        loading.upsert(
            VectorIndex.open_or_create(path, spec, batch_df, AXIS_ALIGNED_CELLS),
            batch_df,
            str(batch_id),
        )
    query_df = create_df(spark, [(0, EAST)], "question_id int, embedding array<float>")
    hits_df = (
        VectorIndex.open(spark, path).searcher().passages(query_df, ["question_id"])
    )
    assert collect_sorted_tuples(hits_df, "hit_rank", "chunk") == [(1, "b"), (2, "a")]


def test_compaction_and_reclustering_preserve_quantized_vectors_and_source_index(
    spark, path
):
    def create_snapshot(chunk_id):
        chunks_df = create_df(spark, [(chunk_id, "a", [-0.5, 1.0])], CHUNKS_SCHEMA)
        return chunks_df.withColumn("exec_date", F.lit(date(2025, 1, chunk_id)))

    source_index = VectorIndex.build(
        path, IndexSpec(2), create_snapshot(1).union(create_snapshot(2))
    )
    mtimes_before = get_file_mtimes(path)
    compacted_index = rebuilding.compact(
        source_index.rows(), f"{path}-lean", source_index.spec
    )
    loading.append_new(compacted_index, create_snapshot(3), "third day")
    recompacted_index = rebuilding.compact(
        compacted_index.rows(), f"{path}-leaner", compacted_index.spec
    )
    entries_df = rebuilding.recluster(
        recompacted_index, f"{path}-reclustered"
    ).entries()
    assert collect_sorted_tuples(
        entries_df, "chunk_id", "em", "n_copies", "first_date", "last_date"
    ) == [(3, [-0.49999, 1.0], 3, date(2025, 1, 1), date(2025, 1, 3))]
    assert get_file_mtimes(path) == mtimes_before


def test_reclustering_preserves_vector_that_would_requantize_to_zero(spark, path):
    source_index = VectorIndex.build(
        path, IndexSpec(2), create_df(spark, [(1, "a", [-1.6e-5, 0.0])], CHUNKS_SCHEMA)
    )
    assert collect_sorted_tuples(
        rebuilding.recluster(source_index, f"{path}-new").entries(), "em"
    ) == [([-0.00001, 0.0],)]


def test_cell_count_increases_as_index_grows(spark, path, probed_cells):
    vectors = generate_clustered_vectors(50_300, n_topics=60)
    chunks_df = create_vector_df(spark, vectors[:50_100], "chunk_id")
    index = VectorIndex.open_or_create(
        path, IndexSpec(64), chunks_df.filter("chunk_id < 100")
    )
    loading.append_new(index, chunks_df.filter("chunk_id < 100"), "first day")
    reader_index = VectorIndex.open(spark, path)
    initial_searcher = index.searcher()
    assert len(index.cells) == 2
    loading.append_new(index, chunks_df, "later")
    assert len(reader_index.cells) > 30 and initial_searcher.entries.count() == 100
    assert sorted(index.entries().select("chunk_id").toArrow()[0].to_pylist()) == [
        *range(50_100)
    ]

    query_vectors = vectors[50_100:]
    hits = (
        reader_index.searcher()
        .search(create_vector_df(spark, query_vectors, "no"), ["no"])
        .collect()
    )
    top_k_thresholds = np.sort(
        l2_normalize(query_vectors) @ l2_normalize(vectors[:50_100]).T
    )[:, -10]
    assert sum(
        hit.score >= top_k_thresholds[hit.no] - 1e-5 for hit in hits
    ) >= 0.95 * 10 * len(query_vectors)
    assert sum(probed_cells) < 0.25 * len(query_vectors) * len(index.cells)


@pytest.mark.parametrize("version", [(), ("chunk_id",)], ids=["mirror", "upsert"])
def test_sync_and_upsert_add_cells_to_initially_empty_index(spark, path, version):
    spec = IndexSpec(2, key=("chunk",), version=version)
    unit_circle_rows = [(i, str(i), [math.cos(i), math.sin(i)]) for i in range(400)]
    for day, batch in enumerate([[(-1, "bad", None)], unit_circle_rows], 1):
        batch_df = create_df(spark, batch, CHUNKS_SCHEMA)
        if version:
            loading.upsert(
                VectorIndex.open_or_create(path, spec, batch_df), batch_df, str(day)
            )
        else:
            loading.sync_index(path, spec, batch_df, date(2025, 1, day))
    cell_ids = collect_sorted_tuples(VectorIndex.open(spark, path).entries(), "cell_id")
    assert len(cell_ids) == 400 and len(set(cell_ids)) == 4


def test_load_validates_snapshot_once_and_reads_only_stored_digests(spark, path):
    chunks_df = materialize(
        create_df(
            spark, [(1, "a", EAST), (2, "b", NORTH), (3, "c", None)], CHUNKS_SCHEMA
        )
    )
    index = VectorIndex.build(
        path,
        IndexSpec(2, key=("chunk",)),
        chunks_df.filter("chunk_id = 1"),
        AXIS_ALIGNED_CELLS,
    )
    plan = get_executed_plan(
        index.entries_for(
            loading.select_rows_to_append(index, chunks_df, ["chunk_id"]),
            AXIS_ALIGNED_CELLS,
        )
    )
    assert plan.count("wrong_dimension") == 1
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == [
        "chunk_digest:binary",
        "chunk_id:bigint,chunk:string,embedding:array<float>",
    ]


def test_creating_searcher_does_not_scan_entries(spark, path):
    index = VectorIndex.build(
        path,
        IndexSpec(2),
        create_df(spark, [(1, "a", EAST)], CHUNKS_SCHEMA),
        AXIS_ALIGNED_CELLS,
    )
    loading.append_new(
        index,
        create_df(spark, [(2, "b", NORTH), (3, "c", [2.0, 1.0])], CHUNKS_SCHEMA),
        "more",
    )
    for data_file in Path(path).rglob("cell_id=*/*.parquet"):
        data_file.write_text("made unreadable for the test")
    searcher = index.searcher()
    assert searcher.n_entries == 3 and searcher.min_cosines == pytest.approx(
        [0.8**0.5, 1]
    )


def test_reclustering_assigns_entries_to_nearest_centroid_and_meets_quality_baseline(
    spark, any_tables
):
    store = ReferenceVectorStore(any_tables, quantized=True)
    rows = sorted(index_recluster(spark, any_tables).collect())
    dates = {
        row["chunk_id"]: row["exec_date"]
        for row in read_rows(any_tables, "chunk_vectors")
    }
    assert [row[:4] for row in rows] == [
        (chunk_id, dates[chunk_id], store.text[chunk_id], store.vectors[i].tolist())
        for chunk_id, i in sorted(store.place.items())
    ]
    if rows:
        unit_vectors = l2_normalize([row.em for row in rows])
        n_cells = math.ceil(math.sqrt(len(rows)))
        centroids = {(row.cell_id, *row.centroid) for row in rows}
        assert len(centroids) == len({row.cell_id for row in rows}) <= n_cells
        assigned_cosines = (unit_vectors * [row.centroid for row in rows]).sum(axis=1)
        assert (
            (unit_vectors @ l2_normalize(np.array([*centroids])[:, 1:]).T).max(axis=1)
            <= assigned_cosines + 1e-6
        ).all()
        baseline_labels = (unit_vectors @ unit_vectors[::n_cells].T).argmax(axis=1)
        baseline_objective = sum(
            np.linalg.norm(unit_vectors[baseline_labels == cell].sum(axis=0))
            for cell in set(baseline_labels)
        )
        assert assigned_cosines.mean() >= baseline_objective / len(rows) - 0.01
