"""Text expressions. Lengths count Unicode code points, and nothing is trimmed or normalized."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_all(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether every keyword is a literal, case-sensitive substring of the text. Never null."""
    matches = text.isNotNull()
    for keyword in dict.fromkeys(keywords):
        matches &= text.contains(keyword)
    return matches


def truncate(text: Column, max_chars: int | None) -> Column:
    """Return the first ``max_chars`` characters, or the whole text if ``max_chars`` is None."""
    return text if max_chars is None else F.substring(text, 1, max_chars)


def split_chunks(text: Column, chunk_chars: int) -> Column:
    """Split the text into consecutive chunks of ``chunk_chars`` characters.

    The last chunk may be shorter. Empty text produces no chunks.
    """
    if chunk_chars < 1:
        raise ValueError(f"chunk_chars must be at least 1, not {chunk_chars}")
    # One regex pass is linear, whereas each substring() would rescan the UTF-8 from the start.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}"), 0)
    return F.when(
        F.octet_length(text).between(1, chunk_chars), F.array(text)
    ).otherwise(chunks)


def chunk_count(length: Column, chunk_chars: int) -> Column:
    """Compute the chunk count from the text length, without splitting. Return 0 for null."""
    return F.coalesce(F.ceil(length / chunk_chars), F.lit(0))


def digest(text: Column) -> Column:
    """Return the text's SHA-256, as a grouping or join key that avoids shuffling the full text."""
    return F.unhex(F.sha2(text, 256))
