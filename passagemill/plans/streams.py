"""Plans that run a streaming job until its input table is consumed, then read the output."""

from pyspark.sql import DataFrame, SparkSession

from passagemill.index.store import VectorIndex
from passagemill.jobs.embedding import EMBEDDED_CHUNKS_SCHEMA, Recipe
from passagemill.operators.chat import Chatbot
from passagemill.plans.search import build_chunk_index
from passagemill.sources.storage import scratch_path
from passagemill.sources.tables import STORED_DIM, read_table, stream_table
from passagemill.streaming.chat import ChatTranscriptTable
from passagemill.streaming.embedding import EmbeddedChunkTable, embed_answer_stream
from passagemill.streaming.indexing import (
    LoadMonitor,
    load_index,
    build_latest_vector_spec,
)
from passagemill.streaming.runner import StreamRunner
from passagemill.streaming.search import SearchResults, RunningTopKHits


def stream_embedding(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Chunk and embed on-topic answers as their files arrive."""
    answers = stream_table(spark, data_dir, "answers")
    path = scratch_path(spark, "embedded")
    embed_answer_stream(
        answers, path, _create_stream_run(spark), recipe
    ).awaitTermination()
    return spark.read.schema(EMBEDDED_CHUNKS_SCHEMA).parquet(path)


def stream_chunk_upsert(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Apply a stream of answer inserts, updates and deletes to the embedded chunk table."""
    chunk_table = EmbeddedChunkTable(spark, scratch_path(spark, "chunks"), recipe)
    chunk_table.load(read_table(spark, data_dir, "answers"))
    chunk_table.follow(
        stream_table(spark, data_dir, "answer_updates"), _create_stream_run(spark)
    ).awaitTermination()
    return chunk_table.read()


def stream_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream embedded chunks into an index, keeping the latest valid vector for each text."""
    path = scratch_path(spark, "index")
    spec = build_latest_vector_spec(STORED_DIM)
    chunks = stream_table(spark, data_dir, "chunk_vectors")
    load_index(chunks, path, spec, _create_stream_run(spark)).awaitTermination()
    return (
        VectorIndex.open(spark, path)
        .entries()
        .select("chunk_id", "exec_date", "chunk", "em")
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count load attempts, retries, abandoned batches and indexed rows per 10-minute window."""
    monitor = LoadMonitor(spark, scratch_path(spark, "monitor"))
    monitor.follow(
        stream_table(spark, data_dir, "bulk_attempts"), _create_stream_run(spark)
    ).awaitTermination()
    return monitor.read()


def stream_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each streamed search request once from a prebuilt index."""
    results = SearchResults(
        spark, scratch_path(spark, "results"), build_chunk_index(spark, data_dir)
    )
    requests = stream_table(spark, data_dir, "search_requests")
    results.serve(requests, _create_stream_run(spark)).awaitTermination()
    return results.read()


def stream_standing_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the exact top 10 chunks per saved question as new chunks arrive."""
    hits = RunningTopKHits(spark, scratch_path(spark, "hits"))
    chunks = stream_table(spark, data_dir, "chunk_vectors")
    questions = read_table(spark, data_dir, "saved_questions")
    hits.follow(
        chunks, questions, STORED_DIM, _create_stream_run(spark)
    ).awaitTermination()
    return hits.read()


def stream_chat(
    spark: SparkSession, data_dir: str, chatbot: Chatbot = Chatbot()
) -> DataFrame:
    """Run the chatbot without retrieval over the stream of chat turns."""
    transcripts = ChatTranscriptTable(
        spark, scratch_path(spark, "transcripts"), chatbot
    )
    transcripts.follow(
        stream_table(spark, data_dir, "chat_turns"), _create_stream_run(spark)
    ).awaitTermination()
    return transcripts.read().select("session_id", "turn_no", "context_chars", "answer")


def stream_rag_chat(
    spark: SparkSession, data_dir: str, chatbot: Chatbot = Chatbot()
) -> DataFrame:
    """Run the index-backed RAG chatbot over the stream of chat turns."""
    searcher = build_chunk_index(spark, data_dir)
    transcripts = ChatTranscriptTable(
        spark, scratch_path(spark, "transcripts"), chatbot, searcher
    )
    transcripts.follow(
        stream_table(spark, data_dir, "chat_turns"), _create_stream_run(spark)
    ).awaitTermination()
    return transcripts.read().select(
        "session_id", "turn_no", "n_hits", "hit_ids", "answer"
    )


def _create_stream_run(spark: SparkSession) -> StreamRunner:
    return StreamRunner(scratch_path(spark, "progress"))
