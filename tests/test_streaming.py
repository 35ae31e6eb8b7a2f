"""Streaming tests with out-of-order, late and duplicate rows in three micro-batches and one restart.

The failure is injected at the worst point: after a batch's output is written but before Spark
commits it to the checkpoint, so the restart replays the batch. The chat turns below are synthetic.
"""

from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest

from passagemill.index.store import VectorIndex
from passagemill.jobs.indexing import refresh
from passagemill.models.embedding import HashingEmbedder
from passagemill.operators.chat import Chatbot
from passagemill.operators.inference import embed_questions
from passagemill.plans import embedding_sql, streams_sql, vectors_sql
from passagemill.plans.search import build_chunk_index
from passagemill.sources.tables import SCHEMAS, read_table, stream_files, get_table_path
from passagemill.streaming.chat import ChatTranscriptTable
from passagemill.streaming.embedding import EmbeddedChunkTable, embed_answer_stream
from passagemill.streaming.indexing import (
    LoadMonitor,
    load_index,
    build_latest_vector_spec,
)
from passagemill.streaming.runner import StreamRunner
from passagemill.streaming.search import SearchResults, RunningTopKHits
from tests import brute_force
from tests.awkward_tables import START_TIME, make_edge_case_rows
from tests.doubles import FailingModel
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    run_sql,
    collect_sorted_tuples,
)


@dataclass(frozen=True)
class FailingStreamRunner(StreamRunner):
    def for_each_batch(self, stream, handler, mode="append"):
        def process_then_fail(batch_df, label):
            handler(batch_df, label)
            if label.endswith("batch 1"):
                raise RuntimeError("stopped on purpose")

        return super().for_each_batch(stream, process_then_fail, mode)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def run_with_a_stop(spark, awkward_tables, tmp_path):
    def run(table_name, start_query):
        stream = stream_files(
            spark,
            get_table_path(awkward_tables, table_name),
            table_name,
            files_per_batch=1,
        )
        with pytest.raises(Exception, match="stopped on purpose"):
            start_query(
                stream, FailingStreamRunner(f"{tmp_path}/progress")
            ).awaitTermination()
        restarted_query = start_query(stream, StreamRunner(f"{tmp_path}/progress"))
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that adds a file to the input directory and returns a stream over it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_file(table_name, rows):
        file_name = f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[table_name]), input_dir / file_name
        )
        return stream_files(spark, str(input_dir), table_name)

    return add_file


def test_streamed_answers_are_embedded_exactly_once(
    spark, awkward_tables, root, tmp_path, arrive
):
    answers = make_edge_case_rows()["answers"]
    for batch in (answers[:60], [], answers[60:]):
        embed_answer_stream(
            arrive("answers", batch), root, StreamRunner(f"{tmp_path}/progress")
        ).awaitTermination()
    expected = run_sql(awkward_tables, embedding_sql.EMBEDDED_TOPIC_CHUNKS)
    assert_same_rows(spark.read.parquet(root).toArrow(), expected)


def test_chunk_table_applies_answer_updates(
    spark, awkward_tables, root, run_with_a_stop
):
    def start_query(stream, runner):
        chunk_table = EmbeddedChunkTable(spark, root)
        chunk_table.load(read_table(spark, awkward_tables, "answers"))
        return chunk_table.follow(stream, runner)

    run_with_a_stop("answer_updates", start_query)
    expected = run_sql(awkward_tables, streams_sql.CURRENT_CHUNKS)
    assert_same_rows(EmbeddedChunkTable(spark, root).read().toArrow(), expected)


def test_index_keeps_latest_vector_per_text(
    spark, awkward_tables, root, run_with_a_stop
):
    spec = build_latest_vector_spec(64)
    run_with_a_stop(
        "chunk_vectors", lambda stream, runner: load_index(stream, root, spec, runner)
    )
    index = VectorIndex.open(spark, root)
    entries = index.entries().select("chunk_id", "exec_date", "chunk", "em")
    assert_same_rows(
        entries.toArrow(), run_sql(awkward_tables, streams_sql.LATEST_ENTRY_PER_TEXT)
    )
    statuses_sql = vectors_sql.VECTOR_STATUSES
    rejected_sql = (
        f"SELECT chunk_id, status AS reason FROM ({statuses_sql}) WHERE status <> 'ok'"
    )
    rejected_df = index.rejected().select("chunk_id", "reason")
    assert_same_rows(rejected_df.toArrow(), run_sql(awkward_tables, rejected_sql))


def test_load_monitor_counts_late_attempts_exactly_once(
    spark, awkward_tables, root, run_with_a_stop
):
    run_with_a_stop("bulk_attempts", LoadMonitor(spark, root).follow)
    expected = run_sql(awkward_tables, streams_sql.LOAD_ACTIVITY)
    assert_same_rows(LoadMonitor(spark, root).read().toArrow(), expected)


def test_search_requests_are_answered_exactly_once(
    spark, awkward_tables, root, run_with_a_stop
):
    results = SearchResults(spark, root, build_chunk_index(spark, awkward_tables))
    run_with_a_stop("search_requests", results.serve)
    rows = collect_sorted_tuples(results.read(), "request_id", "hit_ids")
    assert [request_id for request_id, _ in rows] == sorted(
        {row[0] for row in make_edge_case_rows()["search_requests"]}
    )
    brute_force.check_request_hits(
        awkward_tables, brute_force.ReferenceVectorStore(awkward_tables), dict(rows)
    )


def test_running_top_k_hits_cover_entire_stream(
    spark, awkward_tables, root, run_with_a_stop
):
    hits = RunningTopKHits(spark, root)
    questions = read_table(spark, awkward_tables, "saved_questions")
    run_with_a_stop(
        "chunk_vectors",
        lambda stream, runner: hits.follow(stream, questions, 64, runner),
    )
    assert_same_rows(
        hits.read().toArrow(), run_sql(awkward_tables, streams_sql.STANDING_QUERY_HITS)
    )


def test_chat_without_retrieval_matches_batch_replay(
    spark, awkward_tables, root, run_with_a_stop
):
    run_with_a_stop(
        "chat_turns",
        lambda stream, runner: ChatTranscriptTable(spark, root).follow(stream, runner),
    )
    answers = (
        ChatTranscriptTable(spark, root)
        .read()
        .select("session_id", "turn_no", "context_chars", "answer")
    )
    assert_same_rows(
        answers.toArrow(), run_sql(awkward_tables, streams_sql.CHAT_ANSWERS)
    )


def test_retrieval_chat_answers_are_consistent_with_hits(
    spark, awkward_tables, root, run_with_a_stop
):
    chat = ChatTranscriptTable(
        spark, root, searcher=build_chunk_index(spark, awkward_tables)
    )
    run_with_a_stop("chat_turns", chat.follow)
    brute_force.check_indexed_chat(awkward_tables, chat.read().toArrow().to_pylist())


def test_late_turn_updates_later_answers_and_late_stop_retracts_them(
    spark, root, tmp_path, arrive
):
    def process_turns(turns, fail_on):
        rows = [
            (1, turn_no, START_TIME, question, None, None)
            for turn_no, question in turns
        ]
        chat = ChatTranscriptTable(spark, root, Chatbot(FailingModel(refuses=fail_on)))
        chat.follow(
            arrive("chat_turns", rows), StreamRunner(f"{tmp_path}/progress")
        ).awaitTermination()
        return dict(collect_sorted_tuples(chat.read(), "turn_no", "answer"))

    initial = process_turns([(0, "first"), (4, "last")], fail_on="late")
    updated = process_turns([(2, "late"), (0, "first")], fail_on="first")
    assert (
        updated.keys() == {0, 2, 4}
        and updated[0] == initial[0]
        and updated[4] != initial[4]
    )
    assert process_turns([(1, "BYE"), (9, "ignored")], fail_on="first") == {
        0: initial[0]
    }


def test_daily_index_hits_are_keyed_by_answer_and_chunk(spark, root, arrive):
    corpus = create_df(spark, [(7, "game hardware")], "answer_id bigint, text string")
    refresh(corpus, START_TIME.date(), f"{root}/snapshots", f"{root}/index")
    searcher = VectorIndex.open(spark, f"{root}/index").searcher()
    raw_turns = arrive("chat_turns", [(1, 0, START_TIME, "which game?", None, None)])
    turns = embed_questions(raw_turns, HashingEmbedder())
    requests = turns.selectExpr("session_id AS request_id", "1 AS topn", "embedding")

    chat = ChatTranscriptTable(spark, f"{root}/chat", searcher=searcher)
    chat.follow(turns, StreamRunner(f"{root}/chat-progress")).awaitTermination()
    results = SearchResults(spark, f"{root}/results", searcher)
    results.serve(requests, StreamRunner(f"{root}/search-progress")).awaitTermination()
    assert (
        collect_sorted_tuples(chat.read(), "hit_ids")
        == collect_sorted_tuples(results.read(), "hit_ids")
        == [([(7, 0)],)]
    )
