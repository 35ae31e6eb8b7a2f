"""Batch model inference on DataFrames.

Only the text column is sent to Python workers, in Arrow batches. The UDFs are marked
non-deterministic so the optimizer never inlines one into a downstream filter and runs it twice.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagemill.functions.matrices import to_vectors
from passagemill.functions.prompts import PROMPT_TEMPLATE, fill
from passagemill.models.embedding import Embedder
from passagemill.models.generation import LanguageModel, generate_answers
from passagemill.operators.joins import salted_join


class ModelMismatch(ValueError):
    """Raised on an attempt to mix embeddings from different models or of different dimensions."""


def embed_chunks(chunks: DataFrame, model: Embedder) -> DataFrame:
    """Add an ``embedding`` column computed from ``chunk``."""
    embedded = chunks.withColumn("embedding", embed_text(F.col("chunk"), model))
    return _with_model_metadata(enforce_schema(embedded), model)


def embed_questions(questions: DataFrame, model: Embedder) -> DataFrame:
    """Set ``embedding`` to the query embedding of the full ``question`` text."""
    embedding = embed_text(F.col("question"), model, as_query=True)
    return _with_model_metadata(questions.withColumn("embedding", embedding), model)


def get_model_name(df: DataFrame) -> str | None:
    """Return the name of the model that produced ``embedding``, or None if it is not recorded.

    The name is stored as column metadata. It survives a Parquet round trip as long as the schema
    is inferred on read.
    """
    return df.schema["embedding"].metadata.get("model")


def require_model(df: DataFrame, name: str) -> None:
    """Raise `ModelMismatch` if the embeddings are known to come from a different model."""
    if get_model_name(df) not in (None, name):
        raise ModelMismatch(
            f"these vectors are from {get_model_name(df)}, not from {name}"
        )


def embed_new_chunks(
    chunks: DataFrame, existing: DataFrame, model: Embedder
) -> DataFrame:
    """Add ``embedding`` and ``reused``, calling the model only for texts not in ``existing``.

    ``existing`` holds ``chunk`` and ``embedding`` from the same model. Either input may contain
    any number of duplicate texts.
    """
    require_model(existing, model.name)
    lookup = existing.filter(F.col("embedding").isNotNull()).select(
        "chunk", "embedding"
    )
    joined = salted_join(
        chunks, lookup.dropDuplicates(["chunk"]), "chunk", chunks.columns, "left"
    )
    reused = F.col("embedding").isNotNull()
    embedding = F.coalesce(
        "embedding", embed_text(F.when(~reused, F.col("chunk")), model)
    )
    embedded = joined.select(
        *chunks.columns, embedding.alias("embedding"), reused.alias("reused")
    )
    return _with_model_metadata(embedded, model)


def enforce_schema(df: DataFrame) -> DataFrame:
    """Cast ``chunk`` to a non-null string and ``embedding`` to float32. Fail on a null chunk."""
    # The last argument is unreachable; it lets Spark mark the column as non-nullable.
    chunk = F.coalesce(
        F.col("chunk").cast("string"), F.raise_error("a chunk is null"), F.lit("")
    )
    embedding = F.col("embedding").cast("array<float>")
    return df.withColumns({"chunk": chunk, "embedding": embedding})


def answer_questions(
    questions: DataFrame, model: LanguageModel, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Add ``prompt`` and ``answer`` for each ``question``, using ``context`` if it is present."""
    context = F.col("context") if "context" in questions.columns else F.lit("")
    prompt = fill(template, context=context, question=F.col("question"))
    with_prompts = questions.withColumn("prompt", prompt)
    return with_prompts.withColumn("answer", generate_answer(F.col("prompt"), model))


def embed_text(text: Column, model: Embedder, as_query: bool = False) -> Column:
    """Embed a text column, deduplicating texts within each batch and preserving nulls."""

    @F.arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        embed_fn = model.embed_queries if as_query else model.embed_documents
        distinct_texts = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return to_vectors(_embed_batch(model, embed_fn, distinct_texts)).take(
            encoded.indices
        )

    return embed.asNondeterministic()(text)


def generate_answer(prompt: Column, model: LanguageModel) -> Column:
    """Generate answers, deduplicating prompts within each batch and preserving nulls."""

    @F.arrow_udf("string")
    def generate(prompts: pa.Array) -> pa.Array:
        encoded = prompts.dictionary_encode()
        answers = generate_answers(model, encoded.dictionary.to_pylist())
        return pa.array(answers, pa.string()).take(encoded.indices)

    return generate.asNondeterministic()(prompt)


def _with_model_metadata(df: DataFrame, model: Embedder) -> DataFrame:
    return df.withMetadata("embedding", {"model": model.name})


def _embed_batch(
    model: Embedder, embed_fn: Callable[[list[str]], ArrayLike], texts: list[str]
) -> np.ndarray:
    matrix = np.empty((len(texts), model.dim), np.float32)
    for start in range(0, len(texts), model.batch_size):
        batch = texts[start : start + model.batch_size]
        vectors = embed_fn(batch)
        if len(vectors) != len(batch):
            raise ValueError(
                f"{model.name} gave {len(vectors)} vectors for {len(batch)} texts"
            )
        if invalid_dims := set(map(len, vectors)) - {model.dim}:
            raise ValueError(
                f"{model.name} gave {invalid_dims.pop()} components, not {model.dim}"
            )
        matrix[start : start + len(batch)] = vectors
    return matrix
