"""Small DataFrame and column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    concat_ws,
    greatest,
    lit,
    size,
    transform,
)

from laneledger.session import default_settings
from laneledger.workspace import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up upstream shuffle files."""
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even from inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def map_ngrams(words: Column, width: int, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each n-gram of length ``width``. ``words`` should be bound with ``let``."""
    starts = F.slice(words, 1, greatest(size(words) - (width - 1), lit(0)))
    return transform(
        starts,
        lambda word, i: func(word, *(words[i + offset] for offset in range(1, width))),
    )


def spaced(*words: Column) -> Column:
    """Join ``words`` with single spaces."""
    return concat_ws(" ", *words)


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold in (0, 1] to a fraction, so comparisons use exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10_000)


def ceil_fraction_of(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)`` using integer arithmetic."""
    scaled = count.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))
