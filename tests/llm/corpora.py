"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row row_key kept digest fingerprint rank holder shard label set_id score lang_pred n_words "
    "hit_words ids round_trip n_tokens start findings host verdict page with.dot"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, Unicode and long texts; null, extreme and reused IDs; duplicates."""
    base_text = generate_text(1, 40)
    return [
        (1, base_text),
        (1, base_text),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c "),
        (5, base_text.upper()),
        (6, "É ß İ 🎮 a\u00a0b c\u2003d \x00 \x1c"),
        (7, "é ß İ 🎮 A\u00a0B C\u2003D \x00 \x1c"),
        (8, generate_text(2, 30)),
        (8, generate_text(3, 30)),
        (9, f"{generate_text(4, 220_000)}\n{base_text}"),
        (10, "x" * 100_000),
        (None, base_text),
        (None, generate_text(5, 20)),
        (None, None),
        (SMALLEST_ID, "short one"),
        (LARGEST_ID, "short one"),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding ``CLASHING_COLUMNS`` to expose name collisions."""
    return create_df(spark, rows, schema).select(
        "*", *(F.lit("x").alias(name) for name in CLASHING_COLUMNS)
    )


def sort_rows(rows) -> list[tuple]:
    """Rows in the order that `tests.support.tuples` gives."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
