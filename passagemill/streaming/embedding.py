"""Incremental embedding of new and updated answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagemill.jobs.embedding import EMBEDDED_CHUNKS_SCHEMA, Recipe
from passagemill.operators.changes import CHANGE_ORDER
from passagemill.operators.inference import embed_text
from passagemill.operators.partitioning import repartition_for_inference
from passagemill.operators.ranking import latest_per_key
from passagemill.sources.parts import KeyedTable
from passagemill.streaming.runner import StreamRunner


def embed_answer_stream(
    answers: DataFrame,
    output_path: str,
    runner: StreamRunner,
    config: Recipe = Recipe(),
) -> StreamingQuery:
    """Chunk and embed a stream of new answers, appending to a Parquet directory exactly once."""
    writer = (
        runner.writer(config.embed(answers))
        .format("parquet")
        .option("compression", "zstd")
    )
    return writer.start(output_path)


class EmbeddedChunkTable:
    """Table of embedded chunks maintained from a stream of answer inserts, updates and deletes.

    Each chunk carries the version of the change that produced it. An answer with no remaining
    chunks leaves a tombstone row with a null chunk, so a late, older change cannot restore it.
    """

    def __init__(self, spark: SparkSession, root: str, config: Recipe = Recipe()):
        schema = f"{EMBEDDED_CHUNKS_SCHEMA}, changed_at timestamp_ntz, update_id bigint"
        self._table = KeyedTable(
            spark, root, schema, key=["answer_id"], version=CHANGE_ORDER
        )
        self._recipe = config

    def load(self, answers: DataFrame) -> None:
        """Embed the initial snapshot of the corpus, unless it has already been loaded."""
        self._table.append(
            self._recipe.embed(self._recipe.select(answers)), "initial load"
        )

    def follow(self, updates: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Embed and upsert only the answers changed in each micro-batch."""
        input_df = updates.select("answer_id", "text", "is_deleted", *CHANGE_ORDER)
        return runner.for_each_batch(input_df, self._apply)

    def read(self) -> DataFrame:
        return (
            self._table.read().filter(F.col("chunk_no").isNotNull()).drop(*CHANGE_ORDER)
        )

    def _apply(self, updates: DataFrame, batch_label: str) -> None:
        chunking = self._recipe.chunking
        text = F.col("text")
        chunks = F.when(
            ~F.col("is_deleted") & chunking.keeps(text), chunking.split(text)
        )
        changes_df = updates.select("answer_id", *CHANGE_ORDER, chunks.alias("chunks"))
        chunks_df = repartition_for_inference(
            latest_per_key(changes_df, ["answer_id"], CHANGE_ORDER)
        ).select(
            "answer_id",
            *CHANGE_ORDER,
            F.posexplode_outer("chunks").alias("chunk_no", "chunk"),
        )
        embedding = embed_text(F.col("chunk"), self._recipe.model)
        self._table.upsert(chunks_df.withColumn("embedding", embedding), batch_label)
