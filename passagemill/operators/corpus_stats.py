"""Profile a corpus before incurring inference costs. Each report scans the text once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagemill.functions.aggregates import total
from passagemill.functions.text import chunk_count, split_chunks
from passagemill.operators.chunking import TOPIC, Chunking

# Chunks are hash-partitioned across this many HLL sketches of 2 ** 12 registers. The sketches are
# merged in separate tasks and their estimates summed, with a standard error of about 0.3%.
_N_SKETCHES = 32
_SKETCH_BITS = 12


def count_stages(answers: DataFrame, chunking: Chunking = TOPIC) -> DataFrame:
    """Return one row of answer and chunk counts per stage, plus the amount lost to truncation."""
    length, is_kept = F.col("length"), F.col("kept")
    truncated_len = (
        length
        if chunking.max_chars is None
        else F.least(length, F.lit(chunking.max_chars))
    )
    return _select_length_and_kept(answers, chunking).agg(
        F.count("*").alias("n_answers"),
        F.count_if(length > 0).alias("n_with_text"),
        F.count_if(is_kept).alias("n_kept"),
        F.count_if(is_kept & (length > truncated_len)).alias("n_truncated"),
        total(length - truncated_len, is_kept).alias("chars_cut"),
        total(chunk_count(length, chunking.chunk_chars)).alias("all_chunks"),
        total(chunk_count(truncated_len, chunking.chunk_chars), is_kept).alias(
            "kept_chunks"
        ),
    )


def count_chunks_by_thread(answers: DataFrame, chunking: Chunking = TOPIC) -> DataFrame:
    """Return ``n_answers, all_chunks, kept_chunks, distinct_kept_chunks`` for each thread.

    Rows are pre-aggregated by thread and chunk to avoid skew from large threads.
    """
    text = F.col("text")
    with_counts = answers.withColumn(
        "n_whole", chunk_count(F.length(text), chunking.chunk_chars)
    )
    kept_chunks = F.posexplode_outer(F.when(chunking.keeps(text), chunking.split(text)))
    exploded = with_counts.select(
        "thread_id", "n_whole", kept_chunks.alias("chunk_no", "chunk")
    )
    is_first_answer_row = F.coalesce("chunk_no", F.lit(0)) == 0
    counts = {
        "n_answers": F.count_if(is_first_answer_row),
        "all_chunks": total(F.col("n_whole"), is_first_answer_row),
        "kept_chunks": F.count("chunk"),
    }
    by_chunk = exploded.groupBy("thread_id", "chunk").agg(
        *(c.alias(n) for n, c in counts.items())
    )
    return by_chunk.groupBy("thread_id").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count("chunk").alias("distinct_kept_chunks"),
    )


def compute_length_quantiles(
    answers: DataFrame, per_milles: Sequence[int], chunking: Chunking = TOPIC
) -> DataFrame:
    """Return ``scope, per_mille, n_texts, length_chars`` before and after keyword filtering.

    Text length has low cardinality, so a histogram gives exact quantiles without a full sort.
    """
    lengths = _select_length_and_kept(answers, chunking).filter(
        F.col("length").isNotNull()
    )
    histogram = lengths.groupBy("length").agg(
        F.count("*").alias("all"), F.count_if("kept").alias("kept")
    )
    scope_window = Window.partitionBy("scope")
    cumulative = histogram.unpivot("length", ["all", "kept"], "scope", "n").withColumns(
        {
            "n_texts": F.sum("n").over(scope_window),
            "n_up_to": F.sum("n").over(scope_window.orderBy("length")),
        }
    )
    quantile_rank = F.greatest(F.expr("(per_mille * n_texts + 999) div 1000"), F.lit(1))
    return (
        cumulative.withColumn("per_mille", F.explode(F.lit(list(per_milles))))
        .filter(
            quantile_rank.between(F.col("n_up_to") - F.col("n") + 1, F.col("n_up_to"))
        )
        .select("scope", "per_mille", "n_texts", F.col("length").alias("length_chars"))
    )


def estimate_distinct_chunks(
    answers: DataFrame, chunking: Chunking = TOPIC
) -> DataFrame:
    """Return ``scope, n_chunks, est_distinct`` for all and for kept chunks, using HyperLogLog."""
    text = F.col("text")
    chunk_size = chunking.chunk_chars
    chunks = answers.withColumn("kept", chunking.keeps(text)).select(
        "kept", F.posexplode(split_chunks(text, chunk_size)).alias("chunk_no", "chunk")
    )
    truncated = F.col("chunk")
    if chunking.max_chars is not None:
        truncated = F.left(
            truncated, chunking.max_chars - F.col("chunk_no") * chunk_size
        )
    scoped = chunks.select(
        F.explode(
            F.create_map(
                F.lit("all"), "chunk", F.lit("kept"), F.when(F.col("kept"), truncated)
            )
        )
    )
    hashed = scoped.filter("value <> ''").select(
        "key", F.xxhash64("value").alias("hash")
    )
    bucket_estimates = hashed.groupBy("key", F.pmod("hash", F.lit(_N_SKETCHES))).agg(
        F.count("*").alias("n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("hash", _SKETCH_BITS)).alias("estimate"),
    )

    def summarize_scope(scope: str) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"),
            total(F.col("n"), F.col("key") == scope).alias("n_chunks"),
            total(F.col("estimate"), F.col("key") == scope).alias("est_distinct"),
        )

    summaries = F.array(summarize_scope("all"), summarize_scope("kept")).alias("scopes")
    return bucket_estimates.agg(summaries).select(F.inline("scopes"))


def _select_length_and_kept(answers: DataFrame, chunking: Chunking) -> DataFrame:
    text = F.col("text")
    return answers.select(
        F.length(text).alias("length"), chunking.keeps(text).alias("kept")
    )
