"""Run streaming queries with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from passagemill.sources.storage import temporary_tables


@dataclass(frozen=True)
class StreamRunner:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes all available files and terminates, which suits scheduled jobs.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_label)`` for each micro-batch.

        On restart, Spark replays the uncommitted batch. Its label stays the same, so a table can
        use the label as an idempotency key to write the batch exactly once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with temporary_tables(spark):
                handler(
                    batch_df, f"stream {query_id or self.checkpoint} batch {batch_id}"
                )

        return self.writer(stream).outputMode(mode).foreachBatch(process_batch).start()
