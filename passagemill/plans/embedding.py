"""Plans for embedding the corpus and its questions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.jobs import embedding
from passagemill.jobs.checkpoint import EmbeddingCheckpoint
from passagemill.jobs.embedding import Recipe, open_snapshots
from passagemill.jobs.retrieval import embed_and_store
from passagemill.models.embedding import Embedder, HashingEmbedder
from passagemill.operators import text_model
from passagemill.operators.changes import apply_changes
from passagemill.operators.chunking import WHOLE_CORPUS, chunk_answers
from passagemill.operators.inference import embed_questions
from passagemill.operators.partitioning import repartition_for_inference
from passagemill.plans.corpus import SAMPLE_FRACTION, SAMPLE_SEED
from passagemill.sources.storage import scratch_path
from passagemill.sources.tables import read_table, get_table_path

# The corpus was exported on FIRST_DAY, and its change log ends on LAST_DAY.
FIRST_DAY = date(2025, 3, 1)
LAST_DAY = date(2025, 3, 8)
DAY_AFTER_UPDATES = date(2025, 3, 9)


def daily_embedding(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Build one daily snapshot by truncating, chunking and embedding the on-topic answers."""
    root = scratch_path(spark, "snapshots")
    embedding.embed_daily(
        spark, LAST_DAY, get_table_path(data_dir, "answers"), root, recipe
    )
    return open_snapshots(spark, root).read(LAST_DAY)


def sampled_embedding(
    spark: SparkSession,
    data_dir: str,
    model: Embedder = HashingEmbedder(),
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Embed a sample of whole answers as a trial run, returning five components per vector."""
    answers = read_table(spark, data_dir, "answers")
    embedded, _ = embedding.embed_sample(answers, model, fraction, seed)
    return embedded


def embed_chunks(
    spark: SparkSession, data_dir: str, model: Embedder = HashingEmbedder()
) -> DataFrame:
    """Embed and store the whole corpus, without filtering or truncation."""
    answers = read_table(spark, data_dir, "answers")
    return embed_and_store(
        answers, scratch_path(spark, "embedded"), Recipe(model, WHOLE_CORPUS)
    )


def embed_queries(
    spark: SparkSession, data_dir: str, model: Embedder = HashingEmbedder()
) -> DataFrame:
    """Embed each search request's question using the model's query embedding method."""
    requests = read_table(spark, data_dir, "search_requests").select(
        "request_id", "question"
    )
    return embed_questions(repartition_for_inference(requests.distinct()), model)


def embedding_checkpoint(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Write half of a checkpoint in one run, resume it in a second and reload it in a third."""
    answers = read_table(spark, data_dir, "answers")
    path = scratch_path(spark, "checkpoint")
    EmbeddingCheckpoint(spark, path, recipe, n_slices=2).fill(answers, max_slices=1)
    EmbeddingCheckpoint(spark, path, recipe, n_slices=2).fill(answers)
    return EmbeddingCheckpoint(spark, path, recipe, n_slices=2).load()


def incremental_embedding(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Build a snapshot of the updated corpus, reusing vectors from the previous snapshot."""
    root = scratch_path(spark, "snapshots")
    embedding.embed_daily(
        spark, FIRST_DAY, get_table_path(data_dir, "answers"), root, recipe
    )
    return embedding.embed_incrementally(
        read_updated_corpus(spark, data_dir), root, FIRST_DAY, DAY_AFTER_UPDATES, recipe
    ).drop("exec_date")


def snapshot_backfill(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Backfill eight daily snapshots, each using the corpus as of the start of that day's run."""
    snapshots = open_snapshots(spark, scratch_path(spark, "snapshots"))
    answers = read_table(spark, data_dir, "answers")
    updates = read_table(spark, data_dir, "answer_updates")
    embedding.backfill(
        recipe.select(answers), updates, snapshots, FIRST_DAY, LAST_DAY, recipe
    )
    return snapshots.read_all()


def train_text_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the corpus and use it to embed every chunk and saved question.

    ``kind`` is ``"chunk"`` or ``"question"``, and ``item_id`` is the answer or question id.
    """
    answers = read_table(spark, data_dir, "answers")
    path = scratch_path(spark, "embedder")
    text_model.save_embedder(
        spark, path, text_model.train_embedder(chunk_answers(answers))
    )
    config = Recipe(text_model.load_embedder(spark, path), WHOLE_CORPUS)
    chunks = config.embed(config.select(answers)).select(
        F.lit("chunk"), "answer_id", "chunk_no", "chunk", "embedding"
    )
    saved_questions = read_table(spark, data_dir, "saved_questions")
    questions = embed_questions(saved_questions, config.model).select(
        F.lit("question"), "question_id", F.lit(0), "question", "embedding"
    )
    return chunks.union(questions).toDF(
        "kind", "item_id", "chunk_no", "text", "embedding"
    )


def read_updated_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and text of each answer after applying all updates."""
    answers = read_table(spark, data_dir, "answers").select("answer_id", "text")
    updates = read_table(spark, data_dir, "answer_updates").drop("thread_id", "votes")
    return apply_changes(answers, updates)
