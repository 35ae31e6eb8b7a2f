"""Parquet tables with atomic writes.

Each write goes to a new ``part=...`` directory and is committed by Spark's success marker.
Partial writes are therefore invisible, and files in use by a reader are never modified
or deleted. A table supports only one writer at a time.
"""

import hashlib
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from passagemill.sources.storage import (
    list_complete_partitions,
    join_path,
    create_empty_df,
    write_parquet,
)

_PART = "part"
_PARTS_PER_MERGE = 8


class Part(NamedTuple):
    """The output of write number ``last``, covering writes ``first`` through ``last``."""

    last: int
    first: int
    tag: str
    attempt: str

    @classmethod
    def parse(cls, name: str) -> "Part":
        last, first, tag, attempt = name.split("_")
        return cls(int(last), int(first), tag, attempt)

    @property
    def folder(self) -> str:
        return f"{_PART}={self.last:010d}_{self.first:010d}_{self.tag}_{self.attempt}"


class MultipartTable:
    """A table that supports appends and full overwrites.

    A write's optional ``label`` is an idempotency key identifying its input, such as a micro-batch.
    Writing again with the same label is a no-op, which makes retries safe.

    Rows with a null in any ``partition_by`` column are quarantined: they are stored by the same
    write but excluded from the table's contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def read(self) -> DataFrame:
        return self.content_of(self.live_parts())

    def content_of(self, parts: Sequence[Part]) -> DataFrame:
        """Read the table using only the given parts."""
        return self._scan(parts).drop(_PART)

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows from all committed writes."""
        return self._scan(self._parts(), set_aside=True).drop(_PART)

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parts())

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return not self.missing([label])

    def missing(self, labels: Sequence[str]) -> list[str]:
        """Return the labels that have no committed write."""
        tags = {part.tag for part in self._parts()}
        return [label for label in labels if label_to_tag(label) not in tags]

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append rows and return the number written."""
        return self._write(df, label, first=None)

    def append_and_merge(self, df: DataFrame, label: str | None = None) -> int:
        """Append rows, then compact small parts to limit the number of directories to read."""
        n_rows = self.append(df, label)
        while parts := self._parts_to_merge():
            compacted_df = self.content_of(parts).hint("rebalance", *self.partition_by)
            self._write(compacted_df, None, first=parts[0].first)
        return n_rows

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(df, label, first=0)

    def live_folders(self) -> list[str]:
        """Return the live part directories. Others can be deleted once their readers finish."""
        return [join_path(self.root, part.folder) for part in self.live_parts()]

    def live_parts(self) -> list[Part]:
        """Return the committed parts that have not been superseded, oldest first."""
        live: list[Part] = []
        for part in reversed(self._parts()):
            if not live or part.last < live[-1].first:
                live.append(part)
        return live[::-1]

    def _parts(self) -> list[Part]:
        return [
            Part.parse(name)
            for name in list_complete_partitions(self.spark, self.root, _PART)
        ]

    def _parts_to_merge(self) -> list[Part]:
        """Return the newest parts to compact, once enough of them span the same number of writes.

        This tiered compaction rewrites each row a logarithmic number of times. The oldest part,
        usually the initial bulk load, is never compacted.
        """
        candidates = self.live_parts()[1:][-_PARTS_PER_MERGE:]
        spans = {part.last - part.first for part in candidates}
        return (
            candidates
            if len(candidates) == _PARTS_PER_MERGE and len(spans) == 1
            else []
        )

    def _scan(self, parts: Sequence[Part], set_aside: bool = False) -> DataFrame:
        schema = StructType([*self.schema, StructField(_PART, StringType())])
        if not parts:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        df = reader.parquet(*(join_path(self.root, part.folder) for part in parts))
        not_null_filter = (
            " AND ".join(f"{name} IS NOT NULL" for name in self.partition_by) or "true"
        )
        return df.filter(f"NOT ({not_null_filter})" if set_aside else not_null_filter)

    def _write(self, df: DataFrame, label: str | None, first: int | None) -> int:
        parts = self._parts()
        attempt_id = uuid.uuid4().hex[:12]
        tag = label_to_tag(attempt_id if label is None else label)
        if any(part.tag == tag for part in parts):
            return 0
        sequence_no = parts[-1].last + 1 if parts else 0
        part = Part(
            sequence_no, sequence_no if first is None else first, tag, attempt_id
        )
        path = join_path(self.root, part.folder)
        return write_parquet(df.to(self.schema), path, partition_by=self.partition_by)


class KeyedTable(MultipartTable):
    """A merge-on-read table that returns only the rows of each key's latest version.

    Versions are ordered by the ``version`` columns, with nulls oldest, then by write order. An
    upsert writes only the incoming rows and versions are resolved at read time, so its cost does
    not grow with the table and a late-arriving row never overwrites a newer one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema, partition_by)
        self.key = list(key)
        self.version = list(version)

    def upsert(self, df: DataFrame, label: str | None = None) -> int:
        """Upsert ``df``, which must contain only one version per key."""
        return self.append_and_merge(df, label)

    def content_of(self, parts: Sequence[Part]) -> DataFrame:
        base_df = self._scan(parts[:1])
        if len(parts) < 2:
            return base_df.drop(_PART)
        # Rows in the base part only need ranking if their key also appears in a later part.
        updates_df = self._scan(parts[1:])
        updated_keys = updates_df.select(*self.key).distinct()
        version_window = Window.partitionBy(*self.key).orderBy(
            *map(F.desc, [*self.version, _PART])
        )
        candidates_df = base_df.join(updated_keys, self.key, "left_semi").unionByName(
            updates_df
        )
        latest_df = candidates_df.withColumn(
            "_age", F.rank().over(version_window)
        ).filter("_age = 1")
        unchanged_df = base_df.join(updated_keys, self.key, "left_anti")
        return unchanged_df.unionByName(latest_df.drop("_age")).select(
            *self.schema.names
        )


def label_to_tag(label: str) -> str:
    """Hash a label into the tag used in its part name."""
    return hashlib.sha256(label.encode()).hexdigest()[:20]
