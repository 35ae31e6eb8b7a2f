"""Streaming chatbot that handles arbitrarily late turns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagemill.functions.prompts import is_stop
from passagemill.jobs.retrieval import with_indexed_passages
from passagemill.operators.approximate import CellSearch
from passagemill.operators.chat import Chatbot, replay
from passagemill.operators.conversations import TURN_KEY, with_first_turns
from passagemill.operators.ranking import latest_per_key
from passagemill.sources.parts import KeyedTable
from passagemill.sources.storage import materialize
from passagemill.streaming.runner import StreamRunner

_TRANSCRIPT_SCHEMA = (
    "session_id bigint, turn_no int, question string, n_hits int, hit_ids array<{hit_id}>, "
    "retrieved string, context_chars bigint, answer string"
)


class ChatTranscriptTable:
    """Transcript table that serves as both the chatbot's sink and its state.

    A late turn invalidates every subsequent answer, so a session's state is its full transcript.
    That state is unbounded, so it is stored as one table row per turn rather than as one value in
    Spark's state store. Stop turns and retracted turns are stored with a null answer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        chatbot: Chatbot = Chatbot(),
        searcher: CellSearch | None = None,
    ):
        """If ``searcher`` is set, each turn retrieves the passages nearest to its ``embedding``."""
        schema = _TRANSCRIPT_SCHEMA.format(
            hit_id=searcher.hit_id_type if searcher else "bigint"
        )
        self._table = KeyedTable(spark, root, schema, key=TURN_KEY)
        self._chatbot = chatbot
        self._searcher = searcher

    def follow(self, turns: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Answer the turns in each micro-batch and recompute any answers they invalidate."""
        input_df = turns.select(
            *TURN_KEY, "question", *(["embedding"] if self._searcher else [])
        )
        return runner.for_each_batch(input_df, self._answer)

    def read(self) -> DataFrame:
        """Return the current answer for each answered turn."""
        return self._table.read().filter(F.col("answer").isNotNull()).drop("retrieved")

    def _answer(self, batch_df: DataFrame, batch_label: str) -> None:
        if not self._table.holds(batch_label):
            turns = materialize(self._with_earlier_turns(batch_df))
            self._table.upsert(self._revise(turns), batch_label)

    def _with_earlier_turns(self, batch_df: DataFrame) -> DataFrame:
        """Union the batch with its sessions' stored turns (``is_stored``) and deduplicate."""
        stored_df = self._table.read()
        if self._table.is_written():
            batch_df = materialize(batch_df)
            # The range filter lets Parquet min/max statistics skip the files of old sessions.
            min_id, max_id = batch_df.agg(
                F.min("session_id"), F.max("session_id")
            ).first()
            stored_df = stored_df.filter(F.col("session_id").between(min_id, max_id))
            stored_df = stored_df.join(
                batch_df.select("session_id").distinct(), "session_id", "left_semi"
            )
        turns = batch_df.withColumn("is_stored", F.lit(False)).unionByName(
            stored_df.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
        )
        return latest_per_key(turns, TURN_KEY, ["is_stored"])

    def _revise(self, turns: DataFrame) -> DataFrame:
        """Return rows to upsert: answers from each session's first new turn on, and retractions.

        Earlier turns are only used to rebuild the context from their stored answers. Retrieval
        runs once per turn, even if its answer is recomputed.
        """
        turn_no = F.col("turn_no")
        is_stored = F.col("is_stored")
        turns = with_first_turns(
            turns, turns, first_new=~is_stored, stop=is_stop(F.col("question"))
        )
        turns = turns.filter(F.col("first_new").isNotNull())
        is_before_stop = F.col("stop").isNull() | (turn_no < F.col("stop"))
        needs_answer = turn_no >= F.col("first_new")

        new_df = self._retrieve(turns.filter(is_before_stop & ~is_stored))
        stored_df = turns.filter(is_before_stop & is_stored).drop("embedding")
        prepared_df = new_df.unionByName(stored_df).withColumns(
            {
                "passages": F.col("retrieved"),
                "answer": F.when(~needs_answer, F.col("answer")),
            }
        )
        answered_df = replay(prepared_df, self._chatbot).filter(needs_answer)

        is_new_stop = ~is_stored & (turn_no == F.col("stop"))
        is_retracted = ~is_before_stop & F.col("answer").isNotNull()
        unanswered_df = turns.filter(is_new_stop | is_retracted).select(
            *TURN_KEY, "question"
        )
        return answered_df.unionByName(unanswered_df, allowMissingColumns=True)

    def _retrieve(self, turns: DataFrame) -> DataFrame:
        if self._searcher is None:
            return turns.withColumn("retrieved", F.lit(""))
        queries_df = turns.drop("n_hits", "hit_ids", "retrieved")
        retrieved_df = with_indexed_passages(queries_df, self._searcher)
        return retrieved_df.withColumnRenamed("passages", "retrieved")
