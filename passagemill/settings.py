"""Size limits, read from the Spark session so they can be tuned per cluster with ``--conf``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SizeLimit:
    """A limit on the data held in memory at once, as both a row count and a byte size."""

    name: str
    default_rows: int
    default_bytes: int

    def rows(self, spark: SparkSession, row_bytes: int) -> int:
        """Return how many rows of size ``row_bytes`` fit within both limits (at least one)."""
        max_rows = int(spark.conf.get(f"{self.name}.maxRows", str(self.default_rows)))
        max_bytes = int(
            spark.conf.get(f"{self.name}.maxBytes", str(self.default_bytes))
        )
        return max(1, min(max_rows, max_bytes // row_bytes))

    def require(
        self, spark: SparkSession, n_rows: int, row_bytes: int, label: str
    ) -> None:
        """Raise ``ValueError``, naming the settings to increase, if ``n_rows`` exceeds the limit."""
        if n_rows > (max_rows := self.rows(spark, row_bytes)):
            config_keys = f"{self.name}.maxRows and .maxBytes"
            raise ValueError(
                f"{n_rows} {label} are needed, but {config_keys} allow {max_rows}"
            )


# Limit on data collected and broadcast to every task: questions, centroids and trained models.
BROADCAST_LIMIT = SizeLimit(
    "spark.passagemill.broadcast", default_rows=2_000_000, default_bytes=128 << 20
)

# Limit on the block size that one task compares at a time, for each side of a block join.
BLOCK_LIMIT = SizeLimit(
    "spark.passagemill.block", default_rows=32_768, default_bytes=64 << 20
)
