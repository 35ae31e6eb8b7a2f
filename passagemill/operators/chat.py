"""Batch chatbot inference over many sessions.

Retrieval depends only on the question, so it runs up front as one search over all turns. Only
generation is sequential, because each answer is part of the next prompt. Spark sorts the turns by
session, spilling if needed, and each task streams its partition. A task never buffers a whole
session, only the contexts of the sessions in the current Arrow batch, which is limited to a few MB.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from string import Formatter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.functions.prompts import (
    EXCHANGE_TEMPLATE,
    PROMPT_TEMPLATE,
    check_template,
)
from passagemill.models.generation import DigestModel, LanguageModel, generate_answers
from passagemill.operators.conversations import TURN_KEY
from passagemill.operators.partitioning import repartition_for_inference
from passagemill.session import limit_arrow_batch_size

_OUTPUTS = ("context_chars", "answer")


@dataclass(frozen=True)
class Chatbot:
    """A language model and prompt template. ``max_context_chars`` left-truncates the context."""

    model: LanguageModel = field(default_factory=DigestModel)
    template: str = PROMPT_TEMPLATE
    max_context_chars: int | None = None

    def __post_init__(self) -> None:
        check_template(self.template, "context", "question")
        if self.max_context_chars is not None and self.max_context_chars < 0:
            raise ValueError("max_context_chars must not be negative")

    def prompt(self, context_pieces: list[str], question: str) -> str:
        values = {"context": context_pieces, "question": [question], None: []}
        pieces = []
        for literal, name, _, _ in Formatter().parse(self.template):
            pieces += [literal, *values[name]]
        return "".join(pieces)


class _Context:
    """A session's context buffer, stored in pieces to defer copying until a prompt is built."""

    def __init__(self, max_chars: int | None):
        self.max_chars = max_chars
        self.pieces: list[str] = []
        self.n_chars = 0

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.n_chars += len(text)
        if self.max_chars is not None and self.n_chars > self.max_chars:
            self.pieces = ["".join(self.pieces)[self.n_chars - self.max_chars :]]
            self.n_chars = self.max_chars


def replay(turns: DataFrame, chatbot: Chatbot) -> DataFrame:
    """Answer each session's turns in order, adding ``context_chars`` and ``answer``.

    ``turns`` has one row per ``session_id`` and ``turn_no``, with a ``question`` and two optional
    columns. ``passages`` is retrieved text appended to the context before the turn is answered, and
    is dropped from the output. A non-null ``answer`` is preserved and skips the model call.
    """
    return _answer_in_order(_partition_by_session(turns), chatbot)


def replay_with_and_without_rag(turns: DataFrame, chatbot: Chatbot) -> DataFrame:
    """Add ``rag_answer`` and ``plain_answer`` from two independent replays sharing one shuffle."""
    with_passages = _answer_in_order(_partition_by_session(turns), chatbot)
    answered = _answer_in_order(
        with_passages.withColumnRenamed("answer", "rag_answer"), chatbot
    )
    return answered.withColumnRenamed("answer", "plain_answer").drop("context_chars")


def _partition_by_session(turns: DataFrame) -> DataFrame:
    # Hash the key so Spark cannot reuse an earlier session_id shuffle that AQE has coalesced.
    return repartition_for_inference(
        turns, F.xxhash64("session_id")
    ).sortWithinPartitions(*TURN_KEY)


def _answer_in_order(turns: DataFrame, chatbot: Chatbot) -> DataFrame:
    defaults = {"passages": F.lit(""), "answer": F.lit(None).cast("string")}
    turns = turns.select(
        "*", *(v.alias(n) for n, v in defaults.items() if n not in turns.columns)
    )
    carry_cols = [name for name in turns.columns if name not in ("passages", *_OUTPUTS)]

    def answer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts: dict = {}
        for batch in batches:
            outputs = _answer_batch(chatbot, batch, contexts)
            # Only the last session in this batch can continue into the next batch.
            last_session_id = batch["session_id"][-1].as_py()
            contexts = {last_session_id: contexts[last_session_id]}
            yield pa.record_batch(
                [*batch.select(carry_cols).columns, *outputs], [*carry_cols, *_OUTPUTS]
            )

    limit_arrow_batch_size(turns.sparkSession)
    answer_schema = StructType.fromDDL("context_chars bigint, answer string")
    return turns.mapInArrow(
        answer_batches, StructType([*turns.select(*carry_cols).schema, *answer_schema])
    )


def _answer_batch(
    chatbot: Chatbot, batch: pa.RecordBatch, contexts: dict
) -> list[pa.Array]:
    """Answer sorted turns in micro-batches, each containing the next turn of every session."""
    session_ids, questions, passages, answers = (
        batch[name].to_pylist()
        for name in ("session_id", "question", "passages", "answer")
    )
    micro_batches: dict[int, list[tuple[int, _Context]]] = {}
    for session_id, rows in groupby(range(batch.num_rows), session_ids.__getitem__):
        context = contexts.setdefault(session_id, _Context(chatbot.max_context_chars))
        for turn_offset, row in enumerate(rows):
            micro_batches.setdefault(turn_offset, []).append((row, context))

    context_lengths = [0] * batch.num_rows
    for micro_batch in micro_batches.values():
        for row, context in micro_batch:
            context.add(passages[row])
            context_lengths[row] = context.n_chars
        pending = {row: context for row, context in micro_batch if answers[row] is None}
        prompts = (
            chatbot.prompt(context.pieces, questions[row])
            for row, context in pending.items()
        )
        for row, answer in zip(pending, generate_answers(chatbot.model, prompts)):
            answers[row] = answer
        for row, context in micro_batch:
            context.add(
                EXCHANGE_TEMPLATE.format(question=questions[row], answer=answers[row])
            )
    return [pa.array(context_lengths, pa.int64()), pa.array(answers, pa.string())]
