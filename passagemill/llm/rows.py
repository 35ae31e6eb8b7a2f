"""Row keys for joining corpus-wide results back to documents without carrying the text column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagemill.llm.tasks import temp_column_name
from passagemill.settings import BROADCAST_LIMIT
from passagemill.sources.storage import materialize_with_metrics

_BROADCAST_BYTES_PER_KEY = 128


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Return an (id, text hash) key that distinguishes documents even with null or duplicate ids.

    Identical texts with different ids have different keys, so they do not cause join skew.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``row_key`` and ``text``."""
    return docs.select(row_key().alias("row_key"), text())


def broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint to a table of fixed-width keys if it fits the session's limit.

    Broadcasting avoids shuffling the texts in a join with the corpus. Otherwise the join shuffles
    them once.
    """
    limit = BROADCAST_LIMIT.rows(keys.sparkSession, _BROADCAST_BYTES_PER_KEY)
    return F.broadcast(keys) if n_keys <= limit else keys


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is marked ``kept`` in ``keep_flags``.

    All columns are preserved. Rows with the same id and text are deduplicated.
    """
    key_col = temp_column_name()
    excluded_keys, n_excluded, n_duplicate_keys = materialize_with_metrics(
        keep_flags.groupBy(F.col("row_key").alias(key_col))
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1"),
        F.count_if("kept"),
    )
    keyed_docs = docs.withColumn(key_col, row_key())
    filtered_docs = keyed_docs.join(
        broadcast_if_small(excluded_keys.select(key_col), n_excluded),
        key_col,
        "left_anti",
    )
    if n_duplicate_keys:
        duplicate_keys = broadcast_if_small(
            excluded_keys.filter("kept").select(key_col), n_duplicate_keys
        )
        duplicate_docs = keyed_docs.join(duplicate_keys, key_col, "left_semi")
        filtered_docs = filtered_docs.union(duplicate_docs.dropDuplicates([key_col]))
    return filtered_docs.drop(key_col)
