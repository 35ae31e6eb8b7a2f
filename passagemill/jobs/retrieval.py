"""Retrieve passages for logged chat turns and search requests from a stored corpus or an index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagemill.functions.text import digest
from passagemill.index.store import VectorIndex
from passagemill.jobs.embedding import Recipe
from passagemill.models.embedding import Embedder
from passagemill.operators.approximate import CellSearch, bulk_exact_search
from passagemill.operators.chunking import CHUNK_KEY
from passagemill.operators.conversations import TURN_KEY
from passagemill.operators.inference import ModelMismatch, embed_questions
from passagemill.operators.joins import salted_join
from passagemill.operators.partitioning import repartition_for_inference
from passagemill.operators.search import (
    VECTOR_KEY,
    attach_hits,
    lookup_chunks,
    search_distinct_vectors,
    get_requested_k,
)
from passagemill.sources.storage import materialize, save_and_reload


def embed_and_store(
    answers: DataFrame,
    path: str,
    config: Recipe = Recipe(),
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Embed a freshly read corpus, write it to a new Parquet directory and read it back."""
    return save_and_reload(config.embed(config.select(answers), extra_cols), path)


def with_corpus_passages(
    turns: DataFrame, embedded: DataFrame, model: Embedder
) -> DataFrame:
    """Add ``n_hits`` and ``passages`` from an exact search on each turn's ``question`` text.

    Each distinct question is embedded and searched only once.
    """
    question_id = digest(F.col("question"))
    questions = (
        turns.select("question").distinct().withColumn("question_id", question_id)
    )
    queries = materialize(embed_questions(repartition_for_inference(questions), model))
    hits = bulk_exact_search(queries, embedded, model.dim, ["question_id"], CHUNK_KEY)
    results = attach_hits(
        queries, lookup_chunks(hits, embedded, CHUNK_KEY), ["question_id"], CHUNK_KEY
    )
    return salted_join(
        turns, results.select("question", "n_hits", "passages"), "question", TURN_KEY
    )


def with_exact_passages(turns: DataFrame, chunks: DataFrame, dim: int) -> DataFrame:
    """Replace ``embedding`` with ``n_hits``, ``hit_ids`` and ``passages`` from an exact search."""

    def search(queries: DataFrame) -> DataFrame:
        hits = lookup_chunks(
            bulk_exact_search(queries, chunks, dim, VECTOR_KEY), chunks
        )
        return attach_hits(queries.select(*VECTOR_KEY), hits, VECTOR_KEY)

    return search_distinct_vectors(turns, TURN_KEY, search)


def with_indexed_passages(
    turns: DataFrame, searcher: CellSearch, named_by: Sequence[str] = ()
) -> DataFrame:
    """Like `with_exact_passages`, but using approximate search over an index.

    ``hit_ids`` contains the ``named_by`` columns if given, otherwise the index keys.
    """

    def search(queries: DataFrame) -> DataFrame:
        hits = searcher.passages(queries, VECTOR_KEY)
        return attach_hits(
            queries.select(*VECTOR_KEY), hits, VECTOR_KEY, named_by or searcher.key
        )

    return search_distinct_vectors(turns, TURN_KEY, search)


def retrieve_turn_hits(turns: DataFrame, searcher: CellSearch) -> DataFrame:
    """Search an index and return one row per turn and hit, including the hit's text."""
    turn_embeddings = turns.select(*TURN_KEY, "embedding")
    return search_distinct_vectors(
        turn_embeddings,
        TURN_KEY,
        lambda queries: searcher.passages(queries, VECTOR_KEY),
    )


def retrieve_request_hits(requests: DataFrame, searcher: CellSearch) -> DataFrame:
    """Return up to ``topn`` hits per request, one row per hit, including the hit's text."""

    def search(queries: DataFrame) -> DataFrame:
        return searcher.passages(queries, VECTOR_KEY, get_requested_k())

    return search_distinct_vectors(
        requests, ["request_id"], search, along_with=["topn"]
    )


def retrieve_exact_request_hits(
    requests: DataFrame, chunks: DataFrame, dim: int
) -> DataFrame:
    """Like `retrieve_request_hits`, but using exact search over a table of embedded chunks."""

    def search(queries: DataFrame) -> DataFrame:
        hits = bulk_exact_search(queries, chunks, dim, VECTOR_KEY, k=get_requested_k())
        return lookup_chunks(hits, chunks)

    return search_distinct_vectors(
        requests, ["request_id"], search, along_with=["topn"]
    )


def with_hit_ids(requests: DataFrame, searcher: CellSearch) -> DataFrame:
    """Replace each request's ``embedding`` with ``n_hits`` and up to ``topn`` ``hit_ids``."""

    def search(queries: DataFrame) -> DataFrame:
        hits = searcher.search(queries, VECTOR_KEY, get_requested_k())
        return attach_hits(queries.select(*VECTOR_KEY), hits, VECTOR_KEY, searcher.key)

    return search_distinct_vectors(
        requests, ["request_id"], search, along_with=["topn"]
    )


def embed_for_index(
    questions: DataFrame, index: VectorIndex, model: Embedder
) -> DataFrame:
    """Check that ``model`` matches the index, then embed and materialize the questions."""
    if (index.spec.model, index.spec.dim) != (model.name, model.dim):
        raise ModelMismatch(
            f"{index.path} holds {index.spec}, not the vectors of {model.name}"
        )
    return materialize(embed_questions(repartition_for_inference(questions), model))
