"""Merge updates into the corpus table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.operators.changes import merge_changes
from passagemill.sources.parts import MultipartTable
from passagemill.sources.tables import SCHEMAS


class CorpusTable:
    """The current state of all answers. Each merge atomically commits a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = MultipartTable(spark, root, SCHEMAS["answer_updates"])

    def merge(self, updates: DataFrame, export: DataFrame | None = None) -> None:
        """Merge updates, which may be out of order. The first merge bootstraps from ``export``."""
        is_initial = export is not None and not self._table.is_written()
        self._table.replace(
            merge_changes(export if is_initial else self._table.read(), updates)
        )

    def read(self) -> DataFrame:
        """Return the non-deleted answers, each with the ``changed_at`` of its latest change."""
        active = self._table.read().filter(~F.col("is_deleted"))
        return active.select("answer_id", "thread_id", "text", "votes", "changed_at")

    def current_path(self) -> str:
        """Return the Parquet input path for the embedding job. Deleted answers have no text."""
        return self._table.live_folders()[-1]
