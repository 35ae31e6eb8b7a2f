"""Tests for job recovery when Python workers crash mid-task, simulating executor loss."""

import os
from dataclasses import dataclass
from functools import partial

from pyspark import TaskContext

from passagemill.jobs.embedding import Recipe
from passagemill.models.embedding import HashingEmbedder
from passagemill.models.generation import DigestModel
from passagemill.operators.chat import Chatbot
from passagemill.plans import indexing, indexing_sql, streams, streams_sql
from passagemill.sources.sinks import Delivery, FolderClient
from tests.support import assert_same_rows, read_rows, run_sql, collect_sorted_tuples


def crash_on_first_attempt():
    task_context = TaskContext.get()
    if task_context.partitionId() < 2 and task_context.attemptNumber() == 0:
        os._exit(1)


@dataclass(frozen=True)
class CrashingEmbedder(HashingEmbedder):
    def embed_documents(self, texts):
        crash_on_first_attempt()
        return HashingEmbedder.embed_documents(self, texts)


@dataclass(frozen=True)
class CrashingModel(DigestModel):
    def generate(self, prompts):
        crash_on_first_attempt()
        return DigestModel.generate(self, prompts)


class CrashingClient(FolderClient):
    def send(self, batch_no, rows):
        if batch_no == 2:
            crash_on_first_attempt()
        return FolderClient.send(self, batch_no, rows)


def test_daily_refresh_recovers_from_worker_crash(spark, awkward_tables):
    entries_df = indexing.daily_refresh(
        spark, awkward_tables, Recipe(CrashingEmbedder())
    )
    expected = run_sql(awkward_tables, indexing_sql.ENTRIES_AFTER_TWO_RUNS)
    assert_same_rows(entries_df.toArrow(), expected)


def test_stream_chat_recovers_from_worker_crash(spark, awkward_tables):
    answers_df = streams.stream_chat(spark, awkward_tables, Chatbot(CrashingModel()))
    assert_same_rows(
        answers_df.toArrow(), run_sql(awkward_tables, streams_sql.CHAT_ANSWERS)
    )


def test_batched_sink_recovers_from_worker_crash(spark, awkward_tables, tmp_path):
    client_factory = partial(CrashingClient, str(tmp_path))
    config = Delivery(batch_rows=10, pause_seconds=0)
    status_df = indexing.batched_sink(spark, awkward_tables, client_factory, config)
    assert status_df.count() == len(read_rows(awkward_tables, "chunk_vectors"))
    stored_ids = collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "chunk_id")
    assert stored_ids == collect_sorted_tuples(
        status_df.filter("status = 'stored'"), "chunk_id"
    )
