"""Exact and approximate vector search, and their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.functions import vectors
from passagemill.index.store import IndexSpec, VectorIndex
from passagemill.jobs.embedding import Recipe
from passagemill.jobs.retrieval import (
    embed_and_store,
    retrieve_exact_request_hits,
    retrieve_request_hits,
)
from passagemill.models.embedding import Embedder, HashingEmbedder
from passagemill.operators import evaluation, search
from passagemill.operators.approximate import CellSearch
from passagemill.operators.cells import assign_cells, collect_cells, probe_cells
from passagemill.operators.chunking import CHUNK_KEY, WHOLE_CORPUS
from passagemill.operators.inference import embed_questions
from passagemill.operators.keywords import match_keyword_sets
from passagemill.operators.neighbours import nearest_neighbours
from passagemill.operators.search import exact_search, filter_valid_vectors
from passagemill.sources.storage import scratch_path
from passagemill.sources.tables import STORED_DIM, read_table

EXAMPLE_QUESTION = "choices of gaming pc"
N_PROBES = 4
PROBE_COUNTS = (1, 2, 4, 8, 16, 32)
PREFIX_WIDTHS = (5, 10, 32)


def exact_topk(
    spark: SparkSession,
    data_dir: str,
    question: str = EXAMPLE_QUESTION,
    model: Embedder = HashingEmbedder(),
) -> DataFrame:
    """Return the top 10 passages in the full corpus for a single ad hoc question."""
    recipe = Recipe(model, WHOLE_CORPUS)
    chunks = recipe.embed(recipe.select(read_table(spark, data_dir, "answers")))
    one_row = spark.range(1, numPartitions=1).toDF("question_id")
    questions = embed_questions(
        one_row.withColumn("question", F.lit(question)), recipe.model
    )
    hits = exact_search(
        questions, chunks, recipe.model.dim, chunk_key=CHUNK_KEY, carry=["chunk"]
    )
    return hits.drop("question_id")


def corpus_search(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Embed the raw corpus's on-topic answers and return the top 10 passages per saved question."""
    answers = read_table(spark, data_dir, "answers")
    chunks = embed_and_store(answers, scratch_path(spark, "embedded"), recipe)
    questions = embed_questions(_read_questions(spark, data_dir), recipe.model)
    return exact_search(
        questions, chunks, recipe.model.dim, chunk_key=CHUNK_KEY, carry=["chunk"]
    )


def thread_search(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Return the top 10 forum threads per saved question, ranked by their highest-scoring chunk."""
    answers = read_table(spark, data_dir, "answers").filter(
        F.col("thread_id").isNotNull()
    )
    chunks = recipe.embed(recipe.select(answers), carry=("thread_id",))
    questions = embed_questions(_read_questions(spark, data_dir), recipe.model)
    hits = exact_search(
        questions,
        chunks,
        recipe.model.dim,
        chunk_key=CHUNK_KEY,
        distinct_on="thread_id",
    )
    return hits.select("question_id", "hit_rank", "thread_id", *CHUNK_KEY, "score")


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 10 nearest stored chunks per saved question, including their text."""
    questions = _read_questions(spark, data_dir)
    chunks = _chunks(spark, data_dir)
    return exact_search(questions, chunks, STORED_DIM, carry=["chunk"])


def hit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact hits per saved question, with scores rescaled to the index's 0-1 range."""
    hits = exact_search(
        _read_questions(spark, data_dir), _chunks(spark, data_dir), STORED_DIM
    )
    return hits.withColumn("score", vectors.hit_score(F.col("score")))


def lookup_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact search for each logged request, then look up the text of each hit by key."""
    requests = _read_requests(spark, data_dir)
    chunks = _chunks(spark, data_dir)
    return retrieve_exact_request_hits(requests, chunks, STORED_DIM).drop("topn")


def filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter chunks by each keyword set and return the 10 nearest per set and saved question."""
    chunks = filter_valid_vectors(_chunks(spark, data_dir), STORED_DIM)
    keyword_sets = read_table(spark, data_dir, "keyword_sets")
    matching_chunks = match_keyword_sets(
        chunks, keyword_sets, "chunk", key=["chunk_id"]
    )
    questions = filter_valid_vectors(_read_questions(spark, data_dir), STORED_DIM)
    hits = search.nearest(questions, matching_chunks, STORED_DIM, within="set_id")
    return hits.select("set_id", "question_id", "hit_rank", "chunk_id", "score")


def distinct_chunk_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 passages per saved question, deduplicated by text, with copy counts."""
    chunks = _chunks(spark, data_dir)
    hits = exact_search(
        _read_questions(spark, data_dir), chunks, STORED_DIM, distinct_on="chunk"
    )
    return search.with_copy_counts(hits, filter_valid_vectors(chunks, STORED_DIM))


def snapshot_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved questions against each daily snapshot and flag new hits."""
    questions = _read_questions(spark, data_dir)
    chunks = _chunks(spark, data_dir)
    hits = exact_search(
        questions, chunks, STORED_DIM, within="exec_date", carry=["chunk"]
    )
    flagged = evaluation.flag_new_hits(hits)
    return flagged.select(
        "exec_date", "question_id", "hit_rank", "chunk_id", "score", "is_new"
    )


def cell_probe_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 chunks per saved question by probing its four nearest cells."""
    cells = collect_cells(read_table(spark, data_dir, "start_centroids"), STORED_DIM)
    probes = probe_cells(
        filter_valid_vectors(_read_questions(spark, data_dir), STORED_DIM),
        cells,
        N_PROBES,
    )
    chunks = filter_valid_vectors(_chunks(spark, data_dir), STORED_DIM).select(
        "chunk_id", "embedding"
    )
    return search.nearest(
        probes, assign_cells(chunks, cells), STORED_DIM, on="cell_id", carry=["cell_id"]
    )


def ann_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's ``topn`` approximate hits from a quantized index."""
    searcher = build_chunk_index(spark, data_dir, quantized=True)
    hits = retrieve_request_hits(_read_requests(spark, data_dir), searcher)
    score = vectors.hit_score(F.col("score")).alias("score")
    return hits.select("request_id", "hit_rank", "chunk_id", "chunk", score)


def neighbour_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a k-NN graph linking each stored chunk to its 10 nearest other chunks."""
    return nearest_neighbours(_chunks(spark, data_dir), STORED_DIM)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of index scores over all stored chunks for each saved question."""
    questions = _read_questions(spark, data_dir)
    chunks = _chunks(spark, data_dir)
    return evaluation.score_histogram(questions, chunks, STORED_DIM)


def probe_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall@10 and rows scanned for increasing probe counts."""
    cells = collect_cells(read_table(spark, data_dir, "start_centroids"), STORED_DIM)
    questions = _read_questions(spark, data_dir)
    chunks = _chunks(spark, data_dir)
    return evaluation.recall_by_probes(
        questions, chunks, STORED_DIM, cells, PROBE_COUNTS
    )


def prefix_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true top-10 hits still found when vectors are truncated to each prefix width."""
    questions = _read_questions(spark, data_dir)
    chunks = _chunks(spark, data_dir)
    return evaluation.recall_by_width(questions, chunks, STORED_DIM, PREFIX_WIDTHS)


def build_chunk_index(
    spark: SparkSession, data_dir: str, quantized: bool = False
) -> CellSearch:
    """Load the stored chunks into a new index and return its searcher."""
    spec = IndexSpec(STORED_DIM, quantized=quantized)
    chunks = _chunks(spark, data_dir).drop("exec_date")
    return VectorIndex.build(scratch_path(spark, "index"), spec, chunks).searcher()


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_questions")


def _chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_vectors")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    request_log = read_table(spark, data_dir, "search_requests")
    return request_log.select("request_id", "topn", "embedding").dropDuplicates(
        ["request_id"]
    )
