"""Find where recorded chat sessions end and reconstruct each turn's context."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagemill.functions.aggregates import total
from passagemill.functions.prompts import (
    PASSAGE_TEMPLATE,
    PROMPT_TEMPLATE,
    exchange,
    fill,
    is_stop,
)
from passagemill.functions.text import digest
from passagemill.operators.ranking import with_exclusive_prefix_sum
from passagemill.sources.storage import materialize

TURN_KEY = ("session_id", "turn_no")

_TURN_BUCKET_BITS = 12


def get_answered_turns(log: DataFrame, carry_cols: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated turns with their ``question``, before each session's first stop word."""
    return _filter_before_stop(
        log.select(*TURN_KEY, "question", *carry_cols).dropDuplicates(TURN_KEY), log
    )


def summarize_session_endings(log: DataFrame) -> DataFrame:
    """Return each session's ``stop_turn_no`` and the number of turns before and after it."""
    turn_no = F.col("turn_no")
    stop_turn_no = F.col("stop_turn_no")
    return (
        _with_stop_turn(log.select(*TURN_KEY).distinct(), log)
        .groupBy("session_id", "stop_turn_no")
        .agg(
            F.count_if(stop_turn_no.isNull() | (turn_no < stop_turn_no)).alias(
                "n_answered"
            ),
            F.count_if(turn_no > stop_turn_no).alias("n_ignored"),
        )
    )


def with_history(turns: DataFrame) -> DataFrame:
    """Add ``context``, the session's preceding ``question`` and recorded ``reply`` pairs as text.

    The last context contains the whole session, so no window is larger than one output row.
    """
    window = Window.partitionBy("session_id").orderBy("turn_no")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    exchanges = F.collect_list(exchange(F.col("question"), F.col("reply"))).over(window)
    return turns.withColumn("context", F.concat_ws("", exchanges))


def extract_transcript_turns(messages: DataFrame) -> DataFrame:
    """Extract the turns to answer from messages with columns ``conv_id, turn, role, text``.

    Each user message is a question, and the next message is its ``reply`` if from the assistant.
    Messages with the same turn key are deduplicated by keeping the minimum ``(role, text)``.
    """
    valid = messages.filter(F.col("role").isin("user", "assistant")).dropna(
        subset=["turn", "text"]
    )
    role = F.col("message.role")
    text = F.col("message.text")
    deduped = (
        valid.groupBy(
            F.col("conv_id").alias("session_id"), F.col("turn").alias("turn_no")
        )
        .agg(F.min(F.struct("role", "text")).alias("message"))
        .select(
            *TURN_KEY,
            F.when(role == "user", text).alias("question"),
            F.when(role == "assistant", text).alias("reply"),
        )
    )
    next_reply = F.lead("reply").over(
        Window.partitionBy("session_id").orderBy("turn_no")
    )
    return (
        _filter_before_stop(deduped, deduped)
        .withColumn("reply", next_reply)
        .dropna(subset=["question"])
    )


def with_prompt(turns: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Add ``prompt``, the template rendered with each row's ``context`` and ``question``."""
    prompt = fill(template, context=F.col("context"), question=F.col("question"))
    return turns.withColumn("prompt", prompt)


def measure_context_growth(turns: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the hits, repeated-hit count and context length for each recorded turn.

    ``hits`` contains the turn key, ``hit_rank``, ``chunk_id`` and ``chunk``. Contexts are never
    built and sessions are never collected, so this scales to sessions of any length.
    """
    text = F.col("chunk")
    compact_cols = {
        "hit_chars": F.length(fill(PASSAGE_TEMPLATE, chunk=text)),
        "chunk": digest(text),
    }
    hits = materialize(hits.withColumns(compact_cols))
    first_uses = hits.groupBy("session_id", "chunk").agg(
        F.min("turn_no").alias("turn_no")
    )
    exchange_chars = F.length(exchange(F.col("question"), F.col("reply"))).alias(
        "exchange_chars"
    )
    combined = (
        turns.select(*TURN_KEY, exchange_chars)
        .unionByName(hits.drop("chunk"), allowMissingColumns=True)
        .unionByName(
            first_uses.withColumnRenamed("chunk", "first_used"),
            allowMissingColumns=True,
        )
    )
    hit = F.when(F.col("hit_rank").isNotNull(), F.struct("hit_rank", "chunk_id"))
    per_turn = combined.groupBy(*TURN_KEY).agg(
        F.count("hit_rank").cast("int").alias("n_hits"),
        F.sort_array(F.collect_list(hit))["chunk_id"].alias("hit_ids"),
        (F.count("hit_rank") - F.count("first_used")).cast("int").alias("n_repeated"),
        total(F.col("hit_chars")).alias("hit_chars"),
        F.sum("exchange_chars").alias("exchange_chars"),
    )
    added_chars = F.col("hit_chars") + F.col("exchange_chars")
    cumulative = with_exclusive_prefix_sum(
        materialize(per_turn), added_chars, ["turn_no"], "earlier", ["session_id"]
    )
    context_chars = (F.col("earlier") + F.col("hit_chars")).alias("context_chars")
    return cumulative.select(
        *TURN_KEY, "n_hits", "hit_ids", "n_repeated", context_chars
    )


def with_first_turns(
    turns: DataFrame, log: DataFrame, **conditions: Column
) -> DataFrame:
    """Add a column per named condition with the session's first matching ``turn_no`` in ``log``.

    ``turns`` must contain unique turns from ``log``. Sessions are bucketed by turn number and
    pre-aggregated to one small row per bucket, so the window scales to sessions of any length.
    """
    bucket = F.shiftright("turn_no", _TURN_BUCKET_BITS).alias("_stretch")
    agg_exprs = [
        F.min(F.when(cond, F.col("turn_no"))).alias(name)
        for name, cond in conditions.items()
    ]
    session_window = Window.partitionBy("session_id")
    first_turns = (
        log.groupBy("session_id", bucket)
        .agg(*agg_exprs)
        .withColumns({name: F.min(name).over(session_window) for name in conditions})
        .dropna(how="all", subset=list(conditions))
    )
    joined = turns.select("*", bucket).join(
        first_turns, ["session_id", "_stretch"], "left"
    )
    return joined.drop("_stretch")


def _with_stop_turn(turns: DataFrame, log: DataFrame) -> DataFrame:
    return with_first_turns(turns, log, stop_turn_no=is_stop(F.col("question")))


def _filter_before_stop(turns: DataFrame, log: DataFrame) -> DataFrame:
    with_stop = _with_stop_turn(turns, log)
    return with_stop.filter("stop_turn_no IS NULL OR turn_no < stop_turn_no").drop(
        "stop_turn_no"
    )
