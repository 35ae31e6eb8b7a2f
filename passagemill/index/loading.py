"""Load a snapshot into an index by append, upsert or full sync.

Each load is a single atomic write, so an interrupted load leaves the index unchanged and is safe to
retry. If a load makes the index too large for its cells, the cells are retrained afterwards.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from passagemill.functions.vectors import fingerprint
from passagemill.index.store import (
    IndexSpec,
    VectorIndex,
    repartition_by_cell,
    with_cell_assignment,
)
from passagemill.operators.ranking import latest_per_key
from passagemill.session import run_concurrently

log = logging.getLogger(__name__)

_VALID_ROW_SENTINEL = -1


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. Duplicate keys within the snapshot count as already stored."""

    n_rows: int
    n_added: int
    n_already_stored: int
    n_rejected: int


@dataclass(frozen=True)
class SyncReport:
    n_inserted: int = 0
    n_updated: int = 0
    n_deleted: int = 0


def append_new(
    index: VectorIndex,
    snapshot: DataFrame,
    label: str,
    prefer: Sequence[str] = (),
    n_rows: int | None = None,
) -> LoadReport:
    """Append valid rows whose key is not yet in the index, and quarantine invalid rows.

    Args:
        label: Idempotency key for this input. Reloading the same label writes nothing.
        prefer: Ordering columns for deduplication, if the snapshot can contain duplicate keys.
            The row with the greatest values is kept.
        n_rows: The snapshot's row count, if already known.
    """
    n_rows = snapshot.count() if n_rows is None else n_rows
    n_added, n_rejected = _load(
        index, snapshot, select_rows_to_append(index, snapshot, prefer), label
    )
    report = LoadReport(n_rows, n_added, n_rows - n_added - n_rejected, n_rejected)
    log.info("loaded into %s: %s", index.path, report)
    return report


def select_rows_to_append(
    index: VectorIndex, snapshot: DataFrame, prefer: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that `append_new` writes: one per new key, plus all invalid rows.

    The snapshot is scanned and validated once, and only keys and digests are read from the index.
    """
    validated, dedup_keys = _validate_for_dedup(index, snapshot)
    deduplicated = (
        latest_per_key(validated, dedup_keys, prefer) if prefer else validated
    )
    existing_keys = index.entries().select(
        *index.spec.identity, F.lit(_VALID_ROW_SENTINEL).alias("_fault_no")
    )
    return deduplicated.join(existing_keys, dedup_keys, "left_anti")


def upsert(index: VectorIndex, df: DataFrame, label: str) -> None:
    """Upsert the valid row with the highest version for each key, and quarantine invalid rows."""
    if not index.spec.version:
        raise ValueError(f"{index.path} has no version columns, so it takes no upserts")
    latest = latest_per_key(*_validate_for_dedup(index, df), index.spec.version)
    n_written, n_rejected = _load(index, df, latest, label)
    log.info(
        "upserted %d rows into %s and rejected %d", n_written, index.path, n_rejected
    )


def sync_index(
    path: str, spec: IndexSpec, snapshot: DataFrame, exec_date: date
) -> SyncReport:
    """Sync the index to exactly the snapshot's valid keys, creating the index if needed.

    For duplicate keys, the row with the highest ``chunk_id`` is kept. Each entry records its
    ``inserted_date`` and its ``changed_date``, when the vector last changed. A snapshot with no
    valid rows is treated as a failed export and leaves the index unchanged.
    """
    vector_hash = fingerprint(F.col(spec.vector_column))
    run_date = F.lit(exec_date)
    with_dates = snapshot.withColumns(
        {"inserted_date": run_date, "changed_date": run_date}
    )
    index = VectorIndex.open_or_create(path, spec, with_dates)
    valid = index.valid(snapshot)
    existing = index.entries()
    cells = index.cells
    is_empty, n_before = run_concurrently(index.spark, valid.isEmpty, existing.count)
    if is_empty:
        return SyncReport()

    prefer = ["chunk_id" if "chunk_id" in snapshot.columns else "embedding"]
    latest = latest_per_key(valid, spec.identity, prefer)
    incoming = index.with_stored_vector(with_cell_assignment(latest, cells)).withColumn(
        "vector", vector_hash
    )
    old = F.struct(vector_hash.alias("vector"), "inserted_date", "changed_date").alias(
        "old"
    )
    is_new = F.col("old").isNull()
    is_unchanged = F.col("old.vector") == F.col("vector")
    merged = incoming.join(
        existing.select(*spec.identity, old), spec.identity, "left"
    ).withColumns(
        {
            "inserted_date": F.coalesce("old.inserted_date", run_date),
            "changed_date": F.when(is_unchanged, F.col("old.changed_date")).otherwise(
                run_date
            ),
            "action": F.when(is_new, "insert").when(~is_unchanged, "update"),
        }
    )

    metrics = Observation()
    counts = [
        F.count_if(F.col("action") == name).alias(name) for name in ("insert", "update")
    ]
    n_after = index.replace(
        repartition_by_cell(merged.drop("old")).observe(metrics, *counts), cells
    )
    index.settle(cells)
    n_inserted = metrics.get["insert"]
    n_updated = metrics.get["update"]
    report = SyncReport(n_inserted, n_updated, n_before + n_inserted - n_after)
    log.info("merged %s into %s: %s", exec_date, path, report)
    return report


def _validate_for_dedup(
    index: VectorIndex, df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the validated rows and the dedup key columns. Each invalid row gets a unique key."""
    fault_no = F.expr(
        f"if(fault IS NULL, {_VALID_ROW_SENTINEL}, monotonically_increasing_id())"
    )
    return index.judged(df).withColumn("_fault_no", fault_no), [
        *index.spec.identity,
        "_fault_no",
    ]


def _load(
    index: VectorIndex, source: DataFrame, to_write: DataFrame, label: str
) -> tuple[int, int]:
    """Write ``to_write`` at most once per label. Return the added and rejected row counts."""
    cells = index.cells
    if index.table.holds(label):
        n_added = 0
        n_rejected = index.judged(source).filter("fault IS NOT NULL").count()
    else:
        metrics = Observation()
        entries = index.entries_for(to_write, cells).observe(
            metrics, F.count("fault").alias("n")
        )
        write = index.table.upsert if index.spec.version else index.table.append
        n_written = write(entries, label)
        n_rejected = metrics.get["n"]
        n_added = n_written - n_rejected
    index.settle(cells)
    return n_added, n_rejected
