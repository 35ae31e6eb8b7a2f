"""Embed a corpus in checkpointed slices, so a restart does not repeat their model calls."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.jobs.embedding import EMBEDDED_CHUNKS_SCHEMA, Recipe
from passagemill.operators.chunking import CHUNK_KEY, chunk_answers
from passagemill.operators.inference import embed_chunks
from passagemill.sources import storage
from passagemill.sources.parts import MultipartTable

log = logging.getLogger(__name__)


class IncompleteCheckpoint(RuntimeError):
    """Some slices have not been embedded yet."""


class EmbeddingCheckpoint:
    """A checkpoint of embedded chunks under ``path``, including their keys and text.

    The chunks are written first, split into ``n_slices`` slices. Later runs read that copy, so
    the result is consistent even if the corpus changes between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        config: Recipe = Recipe(),
        n_slices: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.recipe = config
        self.n_slices = n_slices
        schema = "answer_id bigint, chunk_no int, chunk string, slice int"
        self._chunks = MultipartTable(
            spark, storage.join_path(path, "chunks"), schema, ["slice"]
        )
        self._vectors = MultipartTable(
            spark, storage.join_path(path, "vectors"), EMBEDDED_CHUNKS_SCHEMA
        )
        self._claim()

    def missing_slices(self) -> list[int]:
        return [
            int(s)
            for s in self._vectors.missing([str(i) for i in range(self.n_slices)])
        ]

    def fill(self, answers: DataFrame, max_slices: int | None = None) -> None:
        """Embed the missing slices, optionally capped at ``max_slices`` to limit time or cost."""
        if not self._chunks.is_written():
            slice_col = F.pmod(F.xxhash64(*CHUNK_KEY), F.lit(self.n_slices)).cast("int")
            chunks = chunk_answers(answers, self.recipe.chunking)
            self._chunks.replace(chunks.withColumn("slice", slice_col))
        for slice_no in self.missing_slices()[:max_slices]:
            chunks = self._chunks.read().filter(F.col("slice") == slice_no)
            self._vectors.append(embed_chunks(chunks, self.recipe.model), str(slice_no))

    def load(self) -> DataFrame:
        """Read the checkpoint without calling the model. Raise if it is incomplete."""
        if missing := self.missing_slices():
            raise IncompleteCheckpoint(
                f"{self.path} lacks {len(missing)} of {self.n_slices} slices"
            )
        embedded = self._vectors.read()
        log.info("reloaded %d embedded chunks from %s", embedded.count(), self.path)
        return embedded

    def load_or_embed(self, answers: DataFrame) -> DataFrame:
        """Embed any missing slices, then load the checkpoint."""
        self.fill(answers)
        return self.load()

    def _claim(self) -> None:
        """Record the settings, or insist that they are those the checkpoint was begun with."""
        model = self.recipe.model
        chunking = self.recipe.chunking
        settings = asdict(chunking) | {
            "keywords": list(chunking.keywords),
            "model": model.name,
            "dim": model.dim,
            "n_slices": self.n_slices,
        }
        path = storage.join_path(self.path, "checkpoint.json")
        if not storage.exists(self.spark, path):
            storage.write_json(self.spark, path, settings)
        elif (saved_settings := storage.read_json(self.spark, path)) != settings:
            raise ValueError(
                f"{self.path} was begun with {saved_settings}, not {settings}"
            )
