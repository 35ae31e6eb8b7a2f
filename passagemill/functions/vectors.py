"""Vector expressions over ``array<float>`` and ``array<double>``, computed in double precision.

The checks are built from ``array_min``, ``array_max`` and ``array_contains``, which Spark compiles,
rather than from array lambdas, which it interprets.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The index stores components to five decimal places and reports scores to three.
QUANTIZATION_SCALE = 100_000.0
HIT_SCORE_DECIMALS = 3

QUANTIZATION_MODES = ("default", "nearest")
STATUS_OK = "ok"


def is_finite(vector: Column) -> Column:
    """Check whether the vector is non-null and has no null, NaN or infinity. Empty vectors pass."""
    # array_contains is null if nothing matches and a component is null; NaN sorts above infinity.
    bounded_below = F.array_contains(vector, F.lit(-math.inf).cast("float")).eqNullSafe(
        False
    )
    return bounded_below & F.coalesce(F.array_max(vector) < math.inf, F.lit(True))


def is_zero(vector: Column) -> Column:
    """Check whether every component is zero, in which case the direction is undefined."""
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def is_usable(vector: Column, dim: int) -> Column:
    """Check validity for cosine similarity: ``dim`` finite components, not all zero. Never null."""
    return (F.array_size(vector) == dim) & is_finite(vector) & ~is_zero(vector)


def status(vector: Column, dim: int, quantized: bool = True) -> Column:
    """Return the first reason the vector cannot be indexed, or ``"ok"`` if it is valid."""
    reason = (
        F.when(vector.isNull(), "null_vector")
        .when(F.array_size(vector) != dim, "wrong_dimension")
        .when(~is_finite(vector), "not_finite")
        .when(is_zero(vector), "zero")
    )
    if quantized:
        # Quantization is monotonic, so checking the min and max components is sufficient.
        quantizes_to_zero = (_scale_and_shift(F.array_max(vector)) < 1) & (
            _scale_and_shift(F.array_min(vector)) > -1
        )
        reason = reason.when(quantizes_to_zero, "zero_quantized")
    return reason.otherwise(STATUS_OK)


def quantize_component(component: Column, mode: str = "default") -> Column:
    """Quantize a number to five decimal places.

    Both modes scale it and add 0.5. ``"default"`` then truncates toward zero, which moves negative
    numbers up by one step (-0.5 becomes -0.49999); ``"nearest"`` takes the floor, with no bias.
    """
    if mode not in QUANTIZATION_MODES:
        raise ValueError(f"mode must be one of {QUANTIZATION_MODES}, not {mode!r}")
    shifted = _scale_and_shift(component)
    # A double outside the bigint range is already an integer.
    rounded = F.coalesce(shifted.try_cast("bigint").cast("double"), shifted)
    if mode == "nearest":
        rounded = F.when(rounded > shifted, rounded - 1).otherwise(rounded)
    return rounded / QUANTIZATION_SCALE


def quantize(vector: Column, mode: str = "default") -> Column:
    """Apply `quantize_component` to every component, returning ``array<double>``."""
    return F.transform(vector, lambda component: quantize_component(component, mode))


def truncate_vector(vector: Column, dim: int | Column) -> Column:
    """Return the first ``dim`` components without renormalizing."""
    return F.slice(vector, 1, dim)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if the lengths differ or a component is null."""
    products = F.zip_with(
        _to_double_array(left), _to_double_array(right), lambda x, y: x * y
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(_to_double_array(vector), F.lit(0.0), lambda acc, x: acc + x * x)
    )


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity, or null if either vector is zero."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def hit_score(similarity: Column) -> Column:
    """Rescale a cosine similarity to [0, 1] and round it to get the score the index reports."""
    return F.bround((1 + similarity) / 2, HIT_SCORE_DECIMALS)


def fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, for use as a grouping or join key."""
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (0, 1)
    ]
    return F.unhex(F.concat(*hashes))


def _to_double_array(vector: Column) -> Column:
    return vector.cast("array<double>")


def _scale_and_shift(component: Column) -> Column:
    return component.cast("double") * QUANTIZATION_SCALE + 0.5
