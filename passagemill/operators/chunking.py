"""Filter answers and split them into chunks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagemill.functions.text import chunk_count, contains_all, split_chunks, truncate
from passagemill.operators.ranking import with_exclusive_prefix_sum

# Embedding job defaults: topic keywords, chunk size and maximum text length (both in characters).
KEYWORDS = ("game", "hardware")
CHUNK_CHARS = 512
MAX_CHARS = 5120

CHUNK_KEY = ("answer_id", "chunk_no")


@dataclass(frozen=True)
class Chunking:
    """Text filtering and chunking settings. Keywords are matched before truncation."""

    keywords: tuple[str, ...] = ()
    max_chars: int | None = None
    chunk_chars: int = CHUNK_CHARS

    def __post_init__(self) -> None:
        if self.chunk_chars < 1 or (self.max_chars is not None and self.max_chars < 1):
            raise ValueError("chunk_chars and max_chars must be at least 1")

    def keeps(self, text: Column) -> Column:
        return contains_all(text, self.keywords)

    def split(self, text: Column) -> Column:
        """Truncate the text and split it into chunks."""
        return split_chunks(truncate(text, self.max_chars), self.chunk_chars)

    def count(self, text: Column) -> Column:
        """Return the number of chunks in the truncated text."""
        return chunk_count(F.length(truncate(text, self.max_chars)), self.chunk_chars)


WHOLE_CORPUS = Chunking()
TOPIC = Chunking(KEYWORDS, MAX_CHARS)


def select_text(
    df: DataFrame, id_column: str | int, text_column: str | int
) -> DataFrame:
    """Select two columns, by name or position, as a corpus of ``answer_id`` and ``text``."""
    return df.select(
        df[id_column].cast("bigint").alias("answer_id"),
        df[text_column].cast("string").alias("text"),
    )


def add_text_length(answers: DataFrame) -> DataFrame:
    """Add ``answer_len_in_char``, the length of the untruncated text."""
    return answers.withColumn("answer_len_in_char", F.length("text"))


def sort_by_length_desc(answers: DataFrame) -> DataFrame:
    """Add ``answer_len_in_char`` and sort by descending length, then by ID."""
    return add_text_length(answers).orderBy(F.desc("answer_len_in_char"), "answer_id")


def chunk_answers(
    answers: DataFrame,
    chunking: Chunking = WHOLE_CORPUS,
    carry_cols: Sequence[str] = (),
) -> DataFrame:
    """Filter answers and return one row per chunk: ``answer_id, *carry_cols, chunk_no, chunk``."""
    return _explode_chunks(
        answers.filter(chunking.keeps(F.col("text"))), chunking, carry_cols
    )


def number_chunks(
    answers: DataFrame, chunking: Chunking = WHOLE_CORPUS, by_length: bool = False
) -> DataFrame:
    """Return chunks with ``answer_len_in_char`` and ``chunk_pos``, a contiguous zero-based index.

    Positions are ordered by ``answer_id``, or longest answer first if ``by_length`` is set. Offsets
    are computed per answer, before the text is split.
    """
    text = F.col("text")
    filtered = add_text_length(
        answers.filter(chunking.keeps(text)).select("answer_id", "text")
    )
    filtered = filtered.withColumn("_shortness", -F.col("answer_len_in_char"))
    sort_cols = ["_shortness", "answer_id"] if by_length else ["answer_id"]
    with_offsets = with_exclusive_prefix_sum(
        filtered, chunking.count(text), sort_cols, "_first_pos"
    )
    chunks = _explode_chunks(
        with_offsets, chunking, ["answer_len_in_char", "_first_pos"]
    )
    position = (F.col("_first_pos") + F.col("chunk_no")).alias("chunk_pos")
    return chunks.select(*CHUNK_KEY, position, "answer_len_in_char", "chunk")


def _explode_chunks(
    answers: DataFrame, chunking: Chunking, carry_cols: Sequence[str]
) -> DataFrame:
    chunks = F.posexplode(chunking.split(F.col("text"))).alias("chunk_no", "chunk")
    return answers.select("answer_id", *carry_cols, chunks)
