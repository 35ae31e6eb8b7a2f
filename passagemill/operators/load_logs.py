"""Reports on the log of batch write attempts to an external index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagemill.functions.aggregates import total
from passagemill.sources.sinks import MAX_ATTEMPTS

BATCH_KEY = ("load_id", "writer_no", "batch_no")
ATTEMPT_KEY = (*BATCH_KEY, "attempt_no")


def report_by_writer(attempts: DataFrame) -> DataFrame:
    """Count batches, attempts, and indexed, abandoned and open rows per load and writer."""
    batches = attempts.groupBy(*BATCH_KEY).agg(
        *_batch_outcome_aggs(), F.count_distinct("attempt_no").alias("n_attempts")
    )
    n_rows = F.col("n_rows")
    succeeded = F.col("succeeded")
    retries_exhausted = F.col("last_attempt_no") >= MAX_ATTEMPTS
    return batches.groupBy("load_id", "writer_no").agg(
        F.count("*").alias("n_batches"),
        F.sum("n_attempts").alias("n_attempts"),
        total(n_rows, succeeded).alias("rows_indexed"),
        total(n_rows, ~succeeded & retries_exhausted).alias("rows_abandoned"),
        total(n_rows, ~succeeded & ~retries_exhausted).alias("rows_open"),
    )


def unfinished_batches(attempts: DataFrame) -> DataFrame:
    """Return batches that never fully succeeded, with the outcome of their last attempt."""
    last_attempt = F.max_by(
        F.struct("sent_at", "n_failed", "error_text"), "attempt_no"
    ).alias("last")
    batches = attempts.groupBy(*BATCH_KEY).agg(*_batch_outcome_aggs(), last_attempt)
    is_abandoned = (F.col("last_attempt_no") >= MAX_ATTEMPTS).alias("is_abandoned")
    return batches.filter(~F.col("succeeded")).select(
        *BATCH_KEY, "n_rows", "last_attempt_no", "last.*", is_abandoned
    )


def activity_by_window(attempts: DataFrame, duration: str = "10 minutes") -> DataFrame:
    """Count attempts, retries, abandoned batches and indexed rows per time window.

    The log must already be deduplicated.
    """
    is_abandoned = ~_succeeded() & (F.col("attempt_no") >= MAX_ATTEMPTS)
    metrics = {
        "n_attempts": F.count("*"),
        "n_retries": F.count_if(F.col("attempt_no") > 1),
        "n_abandoned": F.count_if(is_abandoned),
        "rows_indexed": total(F.col("n_rows"), _succeeded()),
    }
    windows = attempts.groupBy(
        F.window("sent_at", duration)["start"].alias("window_start")
    )
    return windows.agg(*(metric.alias(name) for name, metric in metrics.items()))


def _succeeded() -> Column:
    return F.col("n_failed").eqNullSafe(0) & F.col("error_text").isNull()


def _batch_outcome_aggs() -> list[Column]:
    return [
        F.max("n_rows").alias("n_rows"),
        F.max("attempt_no").alias("last_attempt_no"),
        F.bool_or(_succeeded()).alias("succeeded"),
    ]
