"""Date-partitioned snapshots: one Parquet directory per date under a common root."""

from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.session import default_setting
from passagemill.sources.storage import (
    list_complete_partitions,
    draft_folder,
    is_complete,
    join_path,
    write_success_marker,
    create_empty_df,
    create_parquet_writer,
    publish_directory,
    write_parquet,
)

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16

# Each open file buffers a row group. Keep the total within Parquet's default for a single file.
_ROW_GROUP_BYTES = (128 << 20) // _MAX_OPEN_FILES


class SnapshotStore:
    """Snapshots in ``root/exec_date=YYYY-MM-DD`` partitions, each visible only once complete."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        """``schema`` is the output schema of `read_all`, including ``exec_date``."""
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)

    def path(self, exec_date: date) -> str:
        return _folder(self.root, exec_date)

    def is_complete(self, exec_date: date) -> bool:
        return is_complete(self.spark, self.path(exec_date))

    def dates(self) -> list[date]:
        """Return the dates with a complete snapshot, oldest first."""
        partition_values = list_complete_partitions(self.spark, self.root, "exec_date")
        return [date.fromisoformat(value) for value in partition_values]

    def write(self, df: DataFrame, exec_date: date) -> int:
        """Overwrite one date's snapshot, even if ``df`` is empty, and return the row count."""
        return write_parquet(df.drop("exec_date"), self.path(exec_date), replace=True)

    def write_many(self, df: DataFrame, dates: Iterable[date] = ()) -> list[date]:
        """Overwrite the snapshot of every ``exec_date`` in ``df`` in one pass and return the dates.

        Any date in ``dates`` that has no rows gets an empty snapshot.

        Each task keeps one file open per date instead of sorting by date, so memory use does not
        grow with the row count. After 16 distinct dates, it falls back to sorting the rest.
        """
        observation = Observation()
        writer = create_parquet_writer(
            df.observe(observation, F.collect_set("exec_date").alias("dates"))
        )
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        with draft_folder(self.spark, self.root) as staging_dir:
            with default_setting(self.spark, _OPEN_FILES_SETTING, _MAX_OPEN_FILES):
                writer.save(staging_dir, partitionBy="exec_date")
            written_dates = set(observation.get["dates"])
            for exec_date in written_dates:
                write_success_marker(self.spark, _folder(staging_dir, exec_date))
                publish_directory(
                    self.spark, _folder(staging_dir, exec_date), self.path(exec_date)
                )
        empty_dates = set(dates) - written_dates
        for exec_date in empty_dates:
            self.write(create_empty_df(self.spark, self.schema), exec_date)
        return sorted(written_dates | empty_dates)

    def read(self, exec_date: date) -> DataFrame:
        """Read one snapshot with its column metadata, without listing or opening other dates."""
        if not self.is_complete(exec_date):
            raise FileNotFoundError(f"no complete snapshot at {self.path(exec_date)}")
        df = self.spark.read.option("basePath", self.root).parquet(self.path(exec_date))
        return df.select(F.col("exec_date").cast("date"), *df.drop("exec_date").columns)

    def read_all(self) -> DataFrame:
        """Read all complete snapshots. Filtering on ``exec_date`` prunes partitions."""
        paths = [self.path(exec_date) for exec_date in self.dates()]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*paths).select(*self.schema.names)

    def each(self) -> Iterator[tuple[date, DataFrame]]:
        """Iterate over complete snapshots as ``(date, DataFrame)`` pairs, oldest first."""
        dates, df = self.dates(), self.read_all()
        return (
            (exec_date, df.filter(F.col("exec_date") == exec_date))
            for exec_date in dates
        )


def _folder(root: str, exec_date: date) -> str:
    return join_path(root, f"exec_date={exec_date.isoformat()}")
