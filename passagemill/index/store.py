"""Create, open and write a vector index.

An index is a directory containing ``index.json`` and the ``entries`` table, partitioned by cell.
Sidecar files are named after the write they belong to: centroids are saved for each full
overwrite, and cell statistics for every write. Centroids are written before their entries, so a
reader always finds the matching centroids.
"""

import logging
import uuid
from dataclasses import asdict, dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.functions.text import digest
from passagemill.functions.vectors import STATUS_OK, quantize, status
from passagemill.operators.approximate import MIN_PROBES, DEFAULT_REACH, CellSearch
from passagemill.operators.cells import (
    Cells,
    assign_cells,
    cells_from_arrow,
    cells_to_arrow,
    compute_cell_stats,
)
from passagemill.operators.clustering import train_index_cells, recommend_cell_count
from passagemill.operators.inference import ModelMismatch, require_model
from passagemill.sources import storage
from passagemill.sources.parts import KeyedTable, Part, MultipartTable, label_to_tag

log = logging.getLogger(__name__)

SIMILARITY = "cosine"

# Default embedding dimension for a production index.
DEFAULT_DIM = 2048

_MANIFEST = "index.json"
_FORMAT = 2


@dataclass(frozen=True)
class IndexSpec:
    """Index configuration, fixed at creation time.

    Attributes:
        dim: The embedding dimension.
        model: The embedding model name. Vectors from different models are not comparable.
        key: The columns that identify an entry.
        quantized: Store vectors truncated to five decimals as ``em``, or as is in ``embedding``.
        version: For an index that supports upserts, the columns that determine a key's latest row.
    """

    dim: int = DEFAULT_DIM
    model: str = "external"
    key: tuple[str, ...] = ("chunk_id",)
    quantized: bool = True
    version: tuple[str, ...] = ()

    @property
    def vector_column(self) -> str:
        return "em" if self.quantized else "embedding"

    @property
    def identity(self) -> list[str]:
        """The key columns with ``chunk`` replaced by its digest, so loads skip the stored text."""
        return ["chunk_digest" if name == "chunk" else name for name in self.key]


def save_cells(spark: SparkSession, path: str, cells: Cells) -> None:
    """Write centroids to Parquet, with dimension, similarity and capacity as schema metadata."""
    meta = {
        "dim": cells.centroids.shape[1],
        "similarity": SIMILARITY,
        "capacity": cells.capacity,
    }
    table = cells_to_arrow(cells).replace_schema_metadata(
        {k: str(v) for k, v in meta.items()}
    )
    storage.write_model_table(spark, path, table)


def load_cells(spark: SparkSession, path: str) -> Cells:
    table = storage.read_model_table(spark, path)
    meta = table.schema.metadata
    return cells_from_arrow(table, int(meta[b"dim"]), float(meta[b"capacity"]))


class VectorIndex:
    """A persistent cosine index. Input rows need an ``embedding`` and may have other columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: IndexSpec,
        row_schema: StructType,
        origin: str,
    ):
        """``origin`` is the tag of the cells that the index was created with."""
        self.spark = spark
        self.path = path
        self.spec = spec
        self.row_schema = row_schema
        self.origin = origin

        payload = [
            field for field in row_schema if field.name not in ("embedding", "em")
        ]
        index_fields = [
            "em array<double>" if spec.quantized else "embedding array<float>",
            *(["chunk_digest binary"] if "chunk" in spec.key else []),
            "fault struct<reason: string, embedding: array<double>>",
            "cell_cosine double, cell_id bigint",
        ]
        schema = StructType([*payload, *StructType.fromDDL(", ".join(index_fields))])
        table_args = storage.join_path(path, "entries"), schema
        self.table = (
            KeyedTable(
                spark,
                *table_args,
                spec.identity,
                spec.version,
                partition_by=["cell_id"],
            )
            if spec.version
            else MultipartTable(spark, *table_args, partition_by=["cell_id"])
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return storage.exists(spark, storage.join_path(path, _MANIFEST))

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, spec: IndexSpec | None = None
    ) -> "VectorIndex":
        """Open an existing index. Raise `ModelMismatch` if ``spec`` is given and does not match."""
        manifest = storage.read_json(spark, storage.join_path(path, _MANIFEST))
        if manifest.get("format") != _FORMAT:
            raise ValueError(
                f"{path} has another release's format; load its snapshots anew"
            )
        fields = manifest["spec"]
        stored = IndexSpec(
            **fields | {name: tuple(fields[name]) for name in ("key", "version")}
        )
        if spec is not None and spec != stored:
            raise ModelMismatch(f"{path} holds {stored}, not {spec}")
        row_schema = StructType.fromJson(manifest["row_schema"])
        return cls(spark, path, stored, row_schema, manifest["origin"])

    @classmethod
    def open_or_create(
        cls, path: str, spec: IndexSpec, df: DataFrame, cells: Cells | None = None
    ) -> "VectorIndex":
        """Open the index, or create an empty one with the schema of ``df``.

        If ``cells`` is omitted, cells are trained on ``df`` and retrained on all entries whenever
        a load takes the index over their capacity.
        """
        if cls.exists(df.sparkSession, path):
            return cls.open(df.sparkSession, path, spec)
        index = cls._draft(path, spec, df, cells)
        index._publish()
        return index

    @classmethod
    def build(
        cls, path: str, spec: IndexSpec, df: DataFrame, cells: Cells | None = None
    ) -> "VectorIndex":
        """Like `open_or_create`, but load ``df``'s valid rows before publishing a new index."""
        if cls.exists(df.sparkSession, path):
            return cls.open(df.sparkSession, path, spec)
        index = cls._draft(path, spec, df, cells)
        cells = index._cells_of([])
        index.replace(index.entries_for(index.valid(df), cells), cells)
        index._publish()
        return index

    @property
    def cells(self) -> Cells:
        """The cells that the entries are currently assigned to."""
        return self._cells_of(self.table.live_parts())

    def entries(self) -> DataFrame:
        """Return the stored entries. Filtering on ``cell_id`` prunes partitions."""
        return self.table.read().drop("fault")

    def rows(self) -> DataFrame:
        """Return the entries as input rows for another index with the same spec."""
        unassigned = self.entries().drop("cell_id", "cell_cosine", "chunk_digest")
        return unassigned.withColumn(
            "embedding", F.col(self.spec.vector_column).cast("array<float>")
        )

    def rejected(self) -> DataFrame:
        """Return the rows quarantined during loads, each with its ``reason``."""
        payload = [
            name for name in self.row_schema.names if name not in ("embedding", "em")
        ]
        return self.table.set_aside().select(
            *payload, "fault.embedding", "fault.reason"
        )

    def searcher(
        self, min_probes: int = MIN_PROBES, reach: float = DEFAULT_REACH
    ) -> CellSearch:
        """Return a searcher over the current entries, isolated from later writes."""
        parts = self.table.live_parts()
        entries = self.table.content_of(parts)
        entries = entries.withColumnRenamed(self.spec.vector_column, "embedding")
        stats, _ = self._census(parts)
        return CellSearch(
            entries, self._cells_of(parts), self.spec.key, stats, min_probes, reach
        )

    def judged(self, df: DataFrame) -> DataFrame:
        """Validate rows and add ``fault`` (null if valid). Raise if they use a different model."""
        require_model(df, self.spec.model)
        status_col = _embedding_status(
            self.spec.dim, self.spec.quantized and "em" not in df.columns
        )
        details = "named_struct('reason', _status, 'embedding', embedding)"
        new_columns = {"fault": F.expr(f"if(_status = '{STATUS_OK}', NULL, {details})")}
        if "chunk" in self.spec.key:
            new_columns["chunk_digest"] = digest(F.col("chunk"))
        return (
            df.withColumn("_status", status_col)
            .withColumns(new_columns)
            .drop("_status")
        )

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass validation by `judged`."""
        return self.judged(df).filter("fault IS NULL")

    def entries_for(self, validated: DataFrame, cells: Cells) -> DataFrame:
        """Prepare rows for writing. Invalid rows get a null cell, which quarantines them."""
        return self.with_stored_vector(
            repartition_by_cell(with_cell_assignment(validated, cells))
        )

    def with_stored_vector(self, validated: DataFrame) -> DataFrame:
        """Quantize vectors if enabled. Keep any existing ``em``: quantization is not idempotent."""
        if not self.spec.quantized:
            return validated
        if "em" not in validated.columns:
            validated = validated.withColumn("em", _quantized_embedding())
        return validated.drop("embedding")

    def replace(self, entries: DataFrame, cells: Cells) -> int:
        """Atomically overwrite the index with ``entries``, already assigned to ``cells``."""
        label = uuid.uuid4().hex
        save_cells(self.spark, self._file("cells", label_to_tag(label)), cells)
        n_entries = self.table.replace(entries, label)
        self._record_census()
        return n_entries

    def relearn(self, n_cells: int | None = None, **train_kwargs: float) -> None:
        """Retrain the cells and reassign all entries. Readers see the old cells until commit."""
        df = self.rows()
        cells = train_index_cells(df, self.spec.dim, n_cells, **train_kwargs)
        n_entries = self.replace(self.entries_for(self.judged(df), cells), cells)
        log.info(
            "%s now holds its %d entries in %d cells", self.path, n_entries, len(cells)
        )

    def settle(self, cells: Cells) -> None:
        """Save cell statistics after a load, and retrain if ``cells`` are over capacity.

        Retraining requires the index to grow fourfold, so all rebuilds combined rewrite at most
        4/3 of the final entry count.
        """
        if self._record_census() <= cells.capacity:
            return
        n_entries = self.entries().count()
        self.relearn(max(recommend_cell_count(n_entries), len(cells)))

    def _record_census(self) -> int:
        """Save cell statistics for the latest write if missing, and return their row total."""
        parts = self.table.live_parts()
        stats, is_stored = self._census(parts)
        if not is_stored:
            storage.write_model_table(
                self.spark, self._file("census", parts[-1].tag), stats
            )
        return int(stats["n_rows"].to_numpy().sum())

    def _census(self, parts: list[Part]) -> tuple[pa.Table, bool]:
        """Return the cell statistics for ``parts`` and whether they are already stored.

        Only parts written since the last stored statistics are scanned. Counts include entries
        superseded by upserts, so they are a conservative upper bound.
        """
        for n_counted in range(len(parts), 0, -1):
            if storage.exists(
                self.spark, path := self._file("census", parts[n_counted - 1].tag)
            ):
                stored = storage.read_model_table(self.spark, path)
                if n_counted == len(parts):
                    return stored, True
                return (
                    compute_cell_stats(
                        self.table.content_of(parts[n_counted:]), stored
                    ),
                    False,
                )
        return compute_cell_stats(self.table.content_of(parts)), False

    def _cells_of(self, parts: list[Part]) -> Cells:
        paths = (
            self._file("cells", tag)
            for tag in [*(part.tag for part in parts[:1]), self.origin]
        )
        return load_cells(
            self.spark, next(p for p in paths if storage.exists(self.spark, p))
        )

    def _file(self, kind: str, tag: str) -> str:
        return storage.join_path(self.path, kind, f"{tag}.parquet")

    @classmethod
    def _draft(
        cls, path: str, spec: IndexSpec, df: DataFrame, cells: Cells | None
    ) -> "VectorIndex":
        if cells is None:
            cells = train_index_cells(df, spec.dim)
        if cells.centroids.shape[1] != spec.dim:
            raise ModelMismatch(f"the centroids do not have {spec.dim} components")
        index = cls(
            df.sparkSession, path, spec, df.schema.toNullable(), uuid.uuid4().hex
        )
        save_cells(index.spark, index._file("cells", index.origin), cells)
        return index

    def _publish(self) -> None:
        """Write the manifest, which makes the index visible to readers."""
        manifest = {
            "format": _FORMAT,
            "similarity": SIMILARITY,
            "spec": asdict(self.spec),
            "origin": self.origin,
            "row_schema": self.row_schema.jsonValue(),
        }
        storage.write_json(
            self.spark, storage.join_path(self.path, _MANIFEST), manifest
        )


def with_cell_assignment(validated: DataFrame, cells: Cells) -> DataFrame:
    """Add ``cell_id`` and ``cell_cosine``, both null for invalid rows."""
    return assign_cells(validated, cells, F.expr("if(fault IS NULL, embedding, NULL)"))


def repartition_by_cell(entries: DataFrame) -> DataFrame:
    """Repartition by cell to reduce the file count, splitting skewed cells across tasks."""
    return entries.hint("rebalance", "cell_id")


# Cache both expressions: every load and micro-batch uses them, and each takes about a hundred JVM
# calls to build.
@cache
def _embedding_status(dim: int, to_be_quantized: bool) -> Column:
    return status(F.col("embedding"), dim, to_be_quantized)


@cache
def _quantized_embedding() -> Column:
    return quantize(F.col("embedding"))
