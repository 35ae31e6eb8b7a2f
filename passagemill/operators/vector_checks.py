"""Data quality checks for stored snapshots of ``chunk_id, exec_date, chunk, embedding``."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagemill.functions import vectors
from passagemill.functions.text import digest
from passagemill.operators.ranking import latest_per_key, top_per_group
from passagemill.operators.search import filter_valid_vectors


def preview(
    df: DataFrame, n_rows: int = 20, n_chars: int = 10, n_dims: int = 5
) -> DataFrame:
    """Return each snapshot's first rows, truncated. NaN and infinite components become null."""
    embedding_head = F.transform(
        vectors.truncate_vector(F.col("embedding"), n_dims),
        lambda x: F.when(F.abs(x) < math.inf, x),
    )
    truncated = df.select(
        "chunk_id",
        "exec_date",
        F.substring("chunk", 1, n_chars).alias("chunk_head"),
        embedding_head.alias("embedding_head"),
    )
    return top_per_group(
        truncated, ["exec_date"], [F.asc("chunk_id")], n_rows, "_no"
    ).drop("_no")


def validate(df: DataFrame, dim: int) -> DataFrame:
    """Add each embedding's `vectors.status`, its ``n_dims``, and its ``norm`` if well-formed."""
    embedding = F.col("embedding")
    with_status = df.withColumn("status", vectors.status(embedding, dim))
    is_well_formed = F.col("status").isin(vectors.STATUS_OK, "zero", "zero_quantized")
    return with_status.withColumns(
        {
            "n_dims": F.array_size(embedding),
            "norm": F.when(is_well_formed, vectors.norm(embedding)),
        }
    )


def measure_quantization(df: DataFrame, dim: int) -> DataFrame:
    """Compute the magnitude and bias of quantization error per ``exec_date`` and ``mode``."""
    components = filter_valid_vectors(df, dim).select(
        "exec_date", F.explode("embedding").alias("x")
    )
    summaries = []
    for mode in vectors.QUANTIZATION_MODES:
        quantized = vectors.quantize_component(F.col("x"), mode)
        error = quantized - F.col("x")
        summaries.append(
            F.struct(
                F.lit(mode).alias("mode"),
                F.count("*").alias("n_components"),
                F.count_if((quantized == 0) & (F.col("x") != 0)).alias("n_zeroed"),
                F.avg(error).alias("mean_error"),
                F.max(F.abs(error)).alias("max_abs_error"),
            )
        )
    by_date = components.groupBy("exec_date").agg(F.array(*summaries).alias("modes"))
    return by_date.select("exec_date", F.inline("modes"))


def build_reverse_map(df: DataFrame) -> DataFrame:
    """Map each distinct finite vector to its highest ``chunk_id`` and its row count, ``n_rows``."""
    return (
        df.filter(vectors.is_finite(F.col("embedding")))
        .groupBy("embedding")
        .agg(F.max("chunk_id").alias("chunk_id"), F.count("*").alias("n_rows"))
        .select("chunk_id", "embedding", "n_rows")
    )


def measure_drift(df: DataFrame, dim: int) -> DataFrame:
    """Compare each text's vector with the one it had in its most recent earlier snapshot.

    Rows are first deduplicated by text and date, so a window partition has at most one row per date.
    """
    deduped = latest_per_key(
        _hash_chunks(filter_valid_vectors(df, dim)),
        ["chunk", "exec_date"],
        ["chunk_id"],
    )
    with_norm = deduped.withColumn("norm", vectors.norm(F.col("embedding")))
    chunk_window = Window.partitionBy("chunk").orderBy("exec_date")
    prev_columns = {
        f"prev_{name}": F.lag(name).over(chunk_window)
        for name in ("chunk_id", "embedding", "norm")
    }
    pairs = with_norm.withColumns(prev_columns).filter(
        F.col("prev_chunk_id").isNotNull()
    )
    pairs = pairs.withColumn(
        "dot", vectors.dot(F.col("embedding"), F.col("prev_embedding"))
    )
    cosine = (F.col("dot") / (F.col("norm") * F.col("prev_norm"))).alias("cosine")
    return pairs.select(
        "chunk_id", "exec_date", "prev_chunk_id", "dot", "norm", "prev_norm", cosine
    )


def diff_snapshots(df: DataFrame) -> DataFrame:
    """For each date, count texts added, removed, kept and first seen since the previous snapshot.

    Each date a text occurs on is paired with the date of its previous occurrence. Aggregating these
    transitions yields at most N squared rows for N snapshot dates.
    """
    dates = F.sort_array(F.collect_set("exec_date")).alias("dates")
    dates_by_chunk = _hash_chunks(df).groupBy("chunk").agg(dates)
    transitions = (
        dates_by_chunk.select("dates", F.posexplode("dates").alias("no", "exec_date"))
        .groupBy("exec_date", F.get("dates", F.col("no") - 1).alias("last_seen"))
        .agg(F.count("*").alias("n_texts"))
    )
    by_date = transitions.groupBy("exec_date").agg(
        F.sum("n_texts").alias("n_texts"),
        F.collect_list(F.struct("last_seen", "n_texts")).alias("steps"),
    )
    date_window = Window.orderBy("exec_date")
    row_counts = df.groupBy("exec_date").agg(F.count("*").alias("n_rows"))
    daily_stats = by_date.join(row_counts, "exec_date").withColumns(
        {
            "prev_date": F.lag("exec_date").over(date_window),
            "prev_texts": F.lag("n_texts", 1, 0).over(date_window),
        }
    )

    def count_last_seen_on(day: Column | None) -> Column:
        matching = F.filter("steps", lambda step: step["last_seen"].eqNullSafe(day))
        return F.coalesce(F.get(matching, 0)["n_texts"], F.lit(0))

    n_kept = F.when(F.col("prev_date").isNull(), 0).otherwise(
        count_last_seen_on(F.col("prev_date"))
    )
    return daily_stats.select(
        "exec_date",
        "prev_date",
        "n_rows",
        (F.col("n_texts") - n_kept).alias("n_added"),
        (F.col("prev_texts") - n_kept).alias("n_removed"),
        n_kept.alias("n_kept"),
        count_last_seen_on(None).alias("n_first_seen"),
    )


def _hash_chunks(df: DataFrame) -> DataFrame:
    return df.withColumn("chunk", digest(F.col("chunk")))
