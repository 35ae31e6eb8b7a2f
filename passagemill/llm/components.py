"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagemill.operators.joins import salted_join
from passagemill.settings import SizeLimit
from passagemill.sources.storage import materialize, materialize_with_metrics

# Graph size at which distributed contraction stops and a single task processes the remaining edges.
SINGLE_TASK_EDGE_LIMIT = SizeLimit(
    "spark.passagemill.lastLinks", default_rows=500_000, default_bytes=64 << 20
)
_BYTES_PER_EDGE = 128


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return the component ``label`` of each ``node`` in ``edges`` (``a``, ``b``), materialized.

    Nodes share a label, the ID of one of them, if and only if they are connected. Each round maps
    every node to the minimum of itself and its neighbours under a random ordering. This shrinks
    even a path graph by a constant factor, and the edges of high-degree nodes are aggregated
    before the shuffle.
    """
    edges, n_edges = materialize_with_metrics(edges)
    if n_edges <= SINGLE_TASK_EDGE_LIMIT.rows(edges.sparkSession, _BYTES_PER_EDGE):
        remaining = edges.select("a", "b").coalesce(1)
        return materialize(
            remaining.mapInArrow(
                _label_remaining_components, "node bigint, label bigint"
            )
        )

    a, b = (
        F.struct(F.xxhash64(F.lit(depth), col), F.col(col).alias("id")) for col in "ab"
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("earlier")
    )
    leaders = materialize(
        endpoints.groupBy("node").agg(F.min("earlier")["id"].alias("label"))
    )
    contracted = _with_label(
        _with_label(edges, leaders, "a", "new_a"), leaders, "b", "new_b"
    )
    contracted = contracted.filter("new_a != new_b").select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    )
    leader_labels = connected_components(contracted.distinct(), depth + 1)
    resolved = _with_label(
        leaders.withColumnRenamed("label", "leader"), leader_labels, "leader"
    )
    return materialize(resolved.select("node", "label"))


def _with_label(
    df: DataFrame, labels: DataFrame, node_col: str, label_col: str = "label"
) -> DataFrame:
    """Add the label of each node in ``node_col``. Isolated nodes are labelled with their own ID."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("label").alias(label_col)
    )
    labelled = salted_join(df, lookup, node_col, df.columns, "left")
    return labelled.withColumn(label_col, F.coalesce(label_col, node_col))


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "label": nodes[roots]})
