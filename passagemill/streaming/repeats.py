"""Streaming deduplication of log records."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key. There is no watermark, so state retains every key.

    Spark shuffles rows to the stateful operator without partial aggregation, so a hot key would
    overload one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "_no", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_no", "min")])
            yield batch.take(first_indices["_no_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )
