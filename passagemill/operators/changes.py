"""Apply a change log of answer inserts, updates and deletes to the corpus."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagemill.operators.ranking import latest_per_key

# Last-write-wins ordering for changes to an answer. The highest update_id breaks timestamp ties.
CHANGE_ORDER = ("changed_at", "update_id")

# The daily run starts at this hour, UTC.
DAILY_RUN_HOUR = 5


def merge_changes(corpus: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert changes and return the latest version of each answer, with its update columns.

    Deleted answers remain as tombstones with ``is_deleted`` set and null content, so the result can
    be merged again: late or duplicate updates never overwrite a newer change. Unchanged answers
    only go through an anti join, which needs no shuffle if the changed IDs can be broadcast.
    """
    versioned = corpus.unionByName(updates.limit(0), allowMissingColumns=True)
    changed_ids = updates.select("answer_id").distinct()
    unchanged = versioned.join(changed_ids, "answer_id", "left_anti")
    existing = versioned.filter(F.col("update_id").isNotNull()).join(
        changed_ids, "answer_id", "semi"
    )
    latest = latest_per_key(existing.unionByName(updates), ["answer_id"], CHANGE_ORDER)
    content_cols = set(latest.columns) - {"answer_id", "is_deleted", *CHANGE_ORDER}
    null_if_deleted = {
        name: F.when(~F.col("is_deleted"), F.col(name)) for name in content_cols
    }
    return unchanged.unionByName(latest.withColumns(null_if_deleted)).fillna(
        {"is_deleted": False}
    )


def apply_changes(corpus: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the corpus with all updates applied and deleted answers removed."""
    return (
        merge_changes(corpus, updates)
        .filter(~F.col("is_deleted"))
        .select(*corpus.columns)
    )


def versions_by_run(
    corpus: DataFrame,
    updates: DataFrame,
    dates: Sequence[date],
    run_hour: int = DAILY_RUN_HOUR,
) -> DataFrame:
    """Return each answer version and the runs it was current for: ``answer_id, text, exec_dates``.

    A run includes changes made strictly before it started. Changes are deduplicated to one per
    answer and day before ordering, so window partitions stay small for frequently edited answers.
    """
    first_date = F.lit(min(dates))
    last_date = F.lit(max(dates))
    day = F.col("changed_at").cast("date")
    next_run = F.when(F.hour("changed_at") < run_hour, day).otherwise(
        F.date_add(day, 1)
    )
    changes = updates.select(
        "answer_id",
        *CHANGE_ORDER,
        F.when(~F.col("is_deleted"), F.col("text")).alias("text"),
        F.greatest(next_run, first_date).alias("since"),
    ).filter(F.col("since") <= last_date)

    next_version_start = F.lead("since").over(
        Window.partitionBy("answer_id").orderBy("since")
    )
    edited = latest_per_key(changes, ["answer_id", "since"], CHANGE_ORDER).select(
        "answer_id", "text", "since", next_version_start.alias("until")
    )
    first_changes = changes.groupBy("answer_id").agg(F.min("since").alias("until"))
    original = corpus.join(first_changes, "answer_id", "left").select(
        "answer_id", "text", first_date.alias("since"), "until"
    )

    valid_to = F.coalesce("until", F.date_add(last_date, 1))
    run_dates = F.filter(
        F.lit(list(dates)), lambda run: (run >= F.col("since")) & (run < valid_to)
    )
    versions = original.unionByName(edited).select(
        "answer_id", "text", run_dates.alias("exec_dates")
    )
    return versions.filter(F.col("text").isNotNull() & (F.size("exec_dates") > 0))
