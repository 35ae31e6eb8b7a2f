"""Compare every plan that has an exact result with its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from passagemill.plans import (
    bucket,
    bucket_sql,
    chat,
    chat_sql,
    corpus,
    corpus_sql,
    embedding,
    embedding_sql,
    indexing,
    indexing_sql,
    search,
    search_sql,
    streams,
    streams_sql,
    vectors,
    vectors_sql,
)
from tests.support import assert_same_rows, run_sql

PLANS = [
    (corpus.parquet_scan, corpus_sql.ALL_ANSWERS),
    (corpus.parquet_sink, corpus_sql.ALL_ANSWERS),
    (corpus.csv_scan, corpus_sql.PARSED_RECORDS),
    (corpus.corpus_upsert, corpus_sql.MERGED_ANSWERS),
    (corpus.project_text, corpus_sql.ANSWER_TEXTS),
    (corpus.keyword_filter, corpus_sql.KEYWORD_MATCHES),
    (corpus.sample_rows, corpus_sql.SAMPLED_ANSWERS),
    (corpus.text_length, corpus_sql.TEXT_LENGTHS),
    (corpus.sort_by_length, corpus_sql.ANSWERS_BY_LENGTH_DESC),
    (corpus.truncate_text, corpus_sql.TEXTS_SPLIT_AT_CAP),
    (corpus.split_chunks, corpus_sql.CHUNK_LISTS),
    (corpus.explode_chunks, corpus_sql.ALL_CHUNKS),
    (corpus.corpus_chunking, corpus_sql.CHUNKS_NUMBERED_BY_LENGTH),
    (corpus.chunk_ordinal, corpus_sql.TOPIC_CHUNKS_NUMBERED),
    (corpus.stage_counts, corpus_sql.STAGE_COUNTS),
    (corpus.chunk_counts, corpus_sql.CHUNKS_PER_THREAD),
    (corpus.length_quantiles, corpus_sql.LENGTH_QUANTILES),
    (embedding.daily_embedding, embedding_sql.DAILY_SNAPSHOT),
    (embedding.sampled_embedding, embedding_sql.EMBEDDED_SAMPLE),
    (embedding.embed_chunks, embedding_sql.EMBEDDED_CORPUS),
    (embedding.embed_queries, embedding_sql.EMBEDDED_REQUESTS),
    (embedding.embedding_checkpoint, embedding_sql.EMBEDDED_TOPIC_CHUNKS),
    (embedding.incremental_embedding, embedding_sql.SNAPSHOT_WITH_REUSE),
    (embedding.snapshot_backfill, embedding_sql.BACKFILLED_SNAPSHOTS),
    (vectors.preview_rows, vectors_sql.EXCERPTS),
    (vectors.enforce_schema, vectors_sql.STORED_ROWS),
    (vectors.validate_vectors, vectors_sql.VECTOR_STATUSES),
    (vectors.vector_prefix, vectors_sql.VECTOR_HEADS),
    (vectors.vector_quantize, vectors_sql.QUANTIZED_VECTORS),
    (vectors.vector_norm, vectors_sql.VECTOR_NORMS),
    (vectors.vector_dot, vectors_sql.DOTS_WITH_QUANTIZED),
    (vectors.cosine_similarity, vectors_sql.COSINES_TO_QUANTIZED),
    (vectors.quantization_error, vectors_sql.QUANTIZATION_ERRORS),
    (vectors.vector_to_chunk_id, vectors_sql.LAST_POSITION_PER_VECTOR),
    (vectors.snapshot_diff, vectors_sql.SNAPSHOT_DIFFERENCES),
    (vectors.embedding_drift, vectors_sql.VECTOR_DRIFT),
    (indexing.index_create, indexing_sql.CELL_MEMBERSHIP),
    (indexing.index_update, indexing_sql.ALL_VALID_ENTRIES),
    (indexing.index_append, indexing_sql.FIRST_ENTRY_PER_TEXT),
    (indexing.index_sync, indexing_sql.MIRRORED_ENTRIES),
    (indexing.daily_refresh, indexing_sql.ENTRIES_AFTER_TWO_RUNS),
    (indexing.index_compaction, indexing_sql.COMPACTED_ENTRIES),
    (indexing.model_migration, indexing_sql.MIGRATED_ENTRIES),
    (indexing.load_report, indexing_sql.ROWS_PER_WRITER),
    (indexing.failed_batches, indexing_sql.UNFINISHED_BATCHES),
    (search.exact_topk, search_sql.TOP_PASSAGES_FOR_EXAMPLE_QUESTION),
    (search.corpus_search, search_sql.TOP_TOPIC_PASSAGES),
    (search.thread_search, search_sql.TOP_THREADS),
    (search.knn_join, search_sql.NEAREST_CHUNKS),
    (search.hit_score, search_sql.INDEX_SCORES),
    (search.lookup_chunks, search_sql.EXACT_HITS_PER_REQUEST),
    (search.filtered_search, search_sql.NEAREST_MATCHING_CHUNKS),
    (search.distinct_chunk_search, search_sql.NEAREST_DISTINCT_TEXTS),
    (search.snapshot_search, search_sql.HITS_PER_SNAPSHOT),
    (search.cell_probe_search, search_sql.NEAREST_IN_FOUR_CELLS),
    (search.score_distribution, search_sql.SCORE_HISTOGRAM),
    (search.probe_recall, search_sql.RECALL_BY_PROBES),
    (search.prefix_recall, search_sql.RECALL_BY_WIDTH),
    (chat.stop_at_sentinel, chat_sql.SESSION_ENDINGS),
    (chat.history_context, chat_sql.RECORDED_CONTEXTS),
    (chat.render_prompt, chat_sql.TRANSCRIPT_PROMPTS),
    (chat.generate_answers, chat_sql.ANSWERS_WITHOUT_CONTEXT),
    (chat.retrieved_context, chat_sql.RETRIEVED_CONTEXTS),
    (chat.rag_batch_answers, chat_sql.ANSWERS_FROM_PASSAGES),
    (chat.chat_replay, chat_sql.PLAIN_CHAT),
    (chat.rag_chat_replay, chat_sql.CHAT_OVER_CORPUS),
    (chat.compare_answers, chat_sql.PLAIN_VS_RAG_ANSWERS),
    (bucket.file_manifest, bucket_sql.MANIFEST),
    (bucket.latest_file, bucket_sql.LATEST_OBJECTS),
    (bucket.expired_files, bucket_sql.EXPIRED_OBJECTS),
    (bucket.copy_plan, bucket_sql.COPY_TARGETS),
    (bucket.snapshot_inventory, bucket_sql.SNAPSHOT_SUMMARIES),
    (streams.stream_embedding, embedding_sql.EMBEDDED_TOPIC_CHUNKS),
    (streams.stream_chunk_upsert, streams_sql.CURRENT_CHUNKS),
    (streams.stream_index_load, streams_sql.LATEST_ENTRY_PER_TEXT),
    (streams.stream_load_monitor, streams_sql.LOAD_ACTIVITY),
    (streams.stream_standing_topk, streams_sql.STANDING_QUERY_HITS),
    (streams.stream_chat, streams_sql.CHAT_ANSWERS),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""

    def run_plan(plan, data_dir):
        return plan(spark, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            params = item.callspec.params
            case = params["plan"], request.getfixturevalue(
                f"{params['any_tables']}_tables"
            )
            futures[case] = pool.submit(run_plan, *case)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("plan", "sql"), PLANS, ids=[plan.__name__ for plan, _ in PLANS]
)
def test_plan_matches_reference_sql(results, any_tables, plan, sql):
    assert_same_rows(results[plan, any_tables].result(), run_sql(any_tables, sql))
