"""Chatbot plans with and without retrieval, and reports on recorded sessions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.functions.prompts import PROMPT_TEMPLATE
from passagemill.jobs import retrieval
from passagemill.jobs.configured_models import (
    GRADER_CONF_KEY,
    load_configured_embedder,
    load_configured_language_model,
)
from passagemill.jobs.embedding import Recipe
from passagemill.models.embedding import Embedder, HashingEmbedder
from passagemill.models.extractive import ExtractiveModel
from passagemill.models.generation import DigestModel, LanguageModel
from passagemill.operators import conversations
from passagemill.operators.answer_quality import score_answer_pairs, summarize_scores
from passagemill.operators.chat import Chatbot, replay, replay_with_and_without_rag
from passagemill.operators.chunking import TOPIC, chunk_answers
from passagemill.operators.conversations import TURN_KEY, get_answered_turns
from passagemill.operators.inference import answer_questions
from passagemill.operators.partitioning import repartition_for_inference
from passagemill.operators.search import attach_hits
from passagemill.operators.text_model import train_embedder
from passagemill.plans.indexing import build_index_from_two_runs
from passagemill.plans.search import build_chunk_index, knn_join
from passagemill.session import run_concurrently
from passagemill.sources.storage import materialize, scratch_path
from passagemill.sources.tables import STORED_DIM, read_table

log = logging.getLogger(__name__)

CONTEXT_LIMIT_CHARS = 8000

_OFFLINE_MODEL_TYPES = (HashingEmbedder, DigestModel, ExtractiveModel)


def stop_at_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each session's stop sentinel and count the turns before and after it."""
    return conversations.summarize_session_endings(
        read_table(spark, data_dir, "chat_turns")
    )


def history_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each turn's context from its session's recorded replies."""
    return conversations.with_history(
        _read_answered_turns(spark, data_dir, "reply")
    ).drop("reply")


def render_prompt(
    spark: SparkSession, data_dir: str, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Render a model-agnostic prompt for every user message in the transcripts."""
    turns = conversations.extract_transcript_turns(
        read_table(spark, data_dir, "conversations")
    )
    prompts = conversations.with_prompt(conversations.with_history(turns), template)
    return prompts.select(*TURN_KEY, "prompt").toDF("conv_id", "turn", "prompt")


def generate_answers(
    spark: SparkSession, data_dir: str, model: LanguageModel = DigestModel()
) -> DataFrame:
    """Answer each search request's question independently, without context or retrieval."""
    requests = read_table(spark, data_dir, "search_requests").select(
        "request_id", "question"
    )
    return answer_questions(repartition_for_inference(requests.distinct()), model).drop(
        "question"
    )


def retrieved_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each saved question's context from its top 10 passages, using exact search."""
    questions = read_table(spark, data_dir, "saved_questions").drop("embedding")
    with_hits = attach_hits(questions, knn_join(spark, data_dir), ["question_id"])
    return with_hits.withColumnRenamed("passages", "context")


def rag_batch_answers(
    spark: SparkSession, data_dir: str, model: LanguageModel = DigestModel()
) -> DataFrame:
    """Answer each saved question from its top 10 passages, using exact search."""
    answered = answer_questions(retrieved_context(spark, data_dir), model)
    return answered.select("question_id", "hit_ids", "context", "answer")


def chat_replay(
    spark: SparkSession, data_dir: str, chatbot: Chatbot = Chatbot()
) -> DataFrame:
    """Replay all sessions without retrieval, adding each answer to the next turn's context."""
    return replay(_read_answered_turns(spark, data_dir), chatbot)


def rag_chat_replay(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = HashingEmbedder(),
    chatbot: Chatbot = Chatbot(),
) -> DataFrame:
    """Run the RAG chatbot end to end: embed the corpus, then answer using exact search."""
    turns = _with_corpus_passages(
        spark, data_dir, _read_answered_turns(spark, data_dir), embedder
    )
    return replay(turns, chatbot).select(*TURN_KEY, "context_chars", "answer")


def rag_chat_indexed(
    spark: SparkSession, data_dir: str, chatbot: Chatbot = Chatbot()
) -> DataFrame:
    """Replay all sessions with the production chatbot, using 10 indexed passages per turn."""
    return _replay_indexed_chat(spark, data_dir, chatbot).drop("context_chars")


def daily_index_chat(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe = Recipe(),
    chatbot: Chatbot = Chatbot(),
) -> DataFrame:
    """Run the production flow: build the index from two daily runs, then answer from it.

    Questions are embedded with the same model as the corpus. ``hits`` holds the retrieved passages.
    """
    index = build_index_from_two_runs(spark, data_dir, recipe)
    queries = retrieval.embed_for_index(
        _read_answered_turns(spark, data_dir), index, recipe.model
    )
    turns = retrieval.with_indexed_passages(
        queries, index.searcher(), named_by=["chunk"]
    )
    answered = replay(turns, chatbot).withColumnRenamed("hit_ids", "hits")
    return answered.select(*TURN_KEY, "n_hits", "hits", "answer")


def rag_chat_capped(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel = DigestModel(),
    max_context_chars: int = CONTEXT_LIMIT_CHARS,
) -> DataFrame:
    """Run the indexed chatbot on only the last ``max_context_chars`` characters of context."""
    return _replay_indexed_chat(
        spark, data_dir, Chatbot(model, PROMPT_TEMPLATE, max_context_chars)
    )


def rag_context_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the context growth and duplication that retrieval causes in each recorded session."""
    queries = _read_answered_turns(spark, data_dir, "embedding")
    searcher = build_chunk_index(spark, data_dir)
    hits = retrieval.retrieve_turn_hits(queries, searcher)
    return conversations.measure_context_growth(
        _read_answered_turns(spark, data_dir, "reply"), hits
    )


def compare_answers(
    spark: SparkSession, data_dir: str, chatbot: Chatbot = Chatbot()
) -> DataFrame:
    """Return each turn's answer without retrieval alongside its answer with exact retrieval."""
    chunks = read_table(spark, data_dir, "chunk_vectors")
    turns = materialize(_read_answered_turns(spark, data_dir, "embedding"))
    pairs = replay_with_and_without_rag(
        retrieval.with_exact_passages(turns, chunks, STORED_DIM), chatbot
    )
    return pairs.select(*TURN_KEY, "question", "n_hits", "plain_answer", "rag_answer")


def served_model_rag(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder | None = None,
    language_model: LanguageModel | None = None,
) -> DataFrame:
    """Run the RAG chatbot end to end with pretrained models, passed in or set in the config.

    A model that is neither passed nor configured falls back to an offline one, which is not
    pretrained. The ``embedding_model`` and ``language_model`` columns record which models ran.
    """
    embedder, language_model = _resolve_models(
        spark, data_dir, embedder, language_model
    )
    turns = _with_corpus_passages(
        spark, data_dir, _read_answered_turns(spark, data_dir), embedder
    )
    answered = replay(turns, Chatbot(language_model))
    result = answered.select(*TURN_KEY, "question", "n_hits", "context_chars", "answer")
    return _with_model_names(result, embedder, language_model)


def answer_quality_review(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder | None = None,
    language_model: LanguageModel | None = None,
    grader: LanguageModel | None = None,
) -> DataFrame:
    """Evaluate whether retrieval improves the answers, returning one row per criterion.

    Models are resolved and reported as in `served_model_rag`. Scores that involve an offline model
    say nothing about a pretrained model, so their ``verdict`` is ``"not_judged"``.
    """
    embedder, language_model = _resolve_models(
        spark, data_dir, embedder, language_model
    )
    grader = grader or load_configured_language_model(spark, GRADER_CONF_KEY)
    turns = _with_corpus_passages(
        spark, data_dir, _read_answered_turns(spark, data_dir, "reply"), embedder
    )
    pairs = replay_with_and_without_rag(turns, Chatbot(language_model))
    summary = summarize_scores(score_answer_pairs(pairs, grader))
    if any(
        isinstance(model, _OFFLINE_MODEL_TYPES)
        for model in (embedder, language_model, grader)
    ):
        summary = summary.withColumn("verdict", F.lit("not_judged"))
    return _with_model_names(summary, embedder, language_model)


def _read_answered_turns(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return get_answered_turns(read_table(spark, data_dir, "chat_turns"), extra_columns)


def _with_corpus_passages(
    spark: SparkSession, data_dir: str, turns: DataFrame, model: Embedder
) -> DataFrame:
    answers = read_table(spark, data_dir, "answers")
    path = scratch_path(spark, "embedded")
    materialized_turns, embedded = run_concurrently(
        spark,
        lambda: materialize(turns),
        lambda: retrieval.embed_and_store(answers, path, Recipe(model)),
    )
    return retrieval.with_corpus_passages(materialized_turns, embedded, model)


def _replay_indexed_chat(
    spark: SparkSession, data_dir: str, chatbot: Chatbot
) -> DataFrame:
    queries = _read_answered_turns(spark, data_dir, "embedding")
    searcher = build_chunk_index(spark, data_dir)
    turns = retrieval.with_indexed_passages(queries, searcher)
    return replay(turns, chatbot).select(
        *TURN_KEY, "n_hits", "hit_ids", "context_chars", "answer"
    )


def _resolve_models(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder | None,
    language_model: LanguageModel | None,
) -> tuple[Embedder, LanguageModel]:
    embedder = embedder or load_configured_embedder(spark)
    language_model = language_model or load_configured_language_model(spark)
    if embedder is None:
        log.warning(
            "no embedding model is configured; learning one from the corpus instead"
        )
        embedder = train_embedder(
            chunk_answers(read_table(spark, data_dir, "answers"), TOPIC)
        )
    if language_model is None:
        log.warning(
            "no language model is configured; answers will only quote their context"
        )
        language_model = ExtractiveModel()
    return embedder, language_model


def _with_model_names(
    df: DataFrame, embedder: Embedder, language_model: LanguageModel
) -> DataFrame:
    return df.withColumns(
        {
            "embedding_model": F.lit(embedder.name),
            "language_model": F.lit(language_model.name),
        }
    )
