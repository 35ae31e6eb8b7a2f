"""Token counting with a cache keyed by content digest, to avoid encoding the same text twice."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.llm.rows import broadcast_if_small, select_keyed_texts, text
from passagemill.llm.segments import ENCODING_SLICE_BYTES
from passagemill.llm.tasks import cache_per_worker, with_arrow_columns
from passagemill.llm.tokenizer_files import TokenizerFile, library_encoder
from passagemill.operators.joins import salted_join
from passagemill.sources.storage import (
    list_complete_partitions,
    join_path,
    materialize,
    materialize_with_metrics,
    create_empty_df,
    save_and_reload,
)

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_path: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``from_cache`` flag for each input row.

    Null text is replaced with an empty string, then ``normalize`` is applied if given. Tokens are
    counted on this normalized text, and the cache is keyed by its SHA-256 and the tokenizer version.
    One document is encoded per uncached digest, and the new counts are appended as a partition that
    is only read once complete. Runs can share a cache, even concurrently.

    Texts are counted without truncation or special tokens. Duplicate rows and rows with null ids
    each get a result. Other columns are ignored. Empty input returns no rows and appends nothing.
    """
    spark = docs.sparkSession
    cache_dir = join_path(cache_path, f"tokenizer={tokenizer.version}")
    texts = select_keyed_texts(
        docs.withColumn("text", normalize(text())) if normalize else docs
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    row_digests = materialize(texts.select("row_key", digest, n_bytes))

    representative_key = F.min("row_key").alias("row_key")
    unique_digests = row_digests.groupBy("digest").agg(
        representative_key, F.count("*").alias("n")
    )
    cache_lookup, _, n_misses, max_digest_rows = materialize_with_metrics(
        unique_digests.join(_read_cached_counts(spark, cache_dir), "digest", "left"),
        F.count_if(F.col("n_tokens").isNull()),
        F.max("n"),
    )
    counts = cache_lookup.filter("n_tokens IS NOT NULL").selectExpr(
        "digest", "n_tokens", "true AS hit"
    )
    if n_misses:
        misses = cache_lookup.filter("n_tokens IS NULL").select("row_key")
        uncached_texts = texts.join(
            broadcast_if_small(misses, n_misses), "row_key", "left_semi"
        )
        new_counts = (
            _with_token_count(uncached_texts, tokenizer)
            .select(digest, "n_tokens")
            .distinct()
        )
        new_counts = save_and_reload(
            new_counts, join_path(cache_dir, f"batch={uuid.uuid4().hex}")
        )
        counts = counts.union(new_counts.withColumn("hit", F.lit(False)))

    return salted_join(
        row_digests, counts, "digest", ["row_key"], max_key_rows=max_digest_rows
    ).select("row_key.doc_id", "n_bytes", "n_tokens", F.col("hit").alias("from_cache"))


def _read_cached_counts(spark: SparkSession, cache_dir: str) -> DataFrame:
    batch_ids = list_complete_partitions(spark, cache_dir, "batch")
    if not batch_ids:
        return create_empty_df(spark, StructType.fromDDL(_CACHE_SCHEMA))
    paths = [join_path(cache_dir, f"batch={batch_id}") for batch_id in batch_ids]
    cached_counts = spark.read.schema(_CACHE_SCHEMA).parquet(*paths)
    return cached_counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _with_token_count(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = cache_per_worker(
        texts.sparkSession,
        library_encoder,
        tokenizer.content,
        tokenizer.is_sentencepiece,
    )

    def count_batch(batch: pa.Array) -> list[pa.Array]:
        return [get_encoder()(batch).value_lengths().cast(pa.int64())]

    return with_arrow_columns(
        texts, count_batch, ["text"], "n_tokens bigint", max_bytes=ENCODING_SLICE_BYTES
    )
