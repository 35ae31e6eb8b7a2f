"""Helpers for highly skewed and highly selective joins, which Spark plans poorly on its own."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagemill.settings import BLOCK_LIMIT, BROADCAST_LIMIT

# Only the most frequent keys are salted. Any key past this cap holds at most 1/4096 of the rows.
_MAX_SALTED_KEYS = 4096
_TYPICAL_ROW_BYTES = 4096
_BYTES_PER_HASHED_KEY = 64


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    max_key_rows: int | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` with few rows per ``key``, salting skewed keys.

    Rows with a skewed key are salted by a hash of ``salt_cols``, and only that key's ``lookup``
    rows are replicated for each salt value. ``df`` is scanned twice, first to detect skewed keys,
    unless the caller passes a small enough ``max_key_rows``, an upper bound on the rows per key.

    Adaptive query execution (AQE) does not cover these cases: it does not split a join whose other
    side comes directly from an aggregation, or one with a small input and a large output.
    """
    rows_per_salt = BLOCK_LIMIT.rows(df.sparkSession, _TYPICAL_ROW_BYTES)
    if max_key_rows is not None and max_key_rows <= rows_per_salt:
        return df.join(lookup, key, how)
    skewed_keys = F.broadcast(
        df.groupBy(F.xxhash64(key).alias("_hash"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_shares"))
        .filter("_shares > 1")
        .orderBy(F.desc("_shares"), "_hash")
        .limit(_MAX_SALTED_KEYS)
    )
    left, right = (
        side.withColumn("_hash", F.xxhash64(key)).join(skewed_keys, "_hash", "left")
        for side in (df, lookup)
    )
    n_salts = F.coalesce("_shares", F.lit(1))
    left = left.select(
        *df.columns, F.pmod(F.xxhash64(*salt_cols), n_salts).alias("_salt")
    )
    right = right.select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return left.join(right, [key, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows whose key is not in ``keys_df`` at scan time, via a broadcast semi join.

    ``keys_df`` should be materialized. This only reduces the input to a downstream join. If there
    are too many key hashes to broadcast, ``df`` is returned unchanged.
    """
    if keys_df.count() > BROADCAST_LIMIT.rows(df.sparkSession, _BYTES_PER_HASHED_KEY):
        return df
    key_hashes = F.broadcast(keys_df.select(F.xxhash64(*key).alias("_hash")))
    return df.join(key_hashes, F.xxhash64(*key) == F.col("_hash"), "left_semi")
