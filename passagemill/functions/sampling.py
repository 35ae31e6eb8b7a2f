"""Deterministic hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 12


def is_sampled(key: Column, fraction: float, seed: int) -> Column:
    """Bernoulli-sample by hashing the seed and key, independent of row order and partitioning."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    hash_value = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("bigint")
    return hash_value < round(fraction * 16**_HEX_DIGITS)
