"""Fuzzy name matching by edit distance, without an all-pairs comparison.

Each known name is split into ``max_edits + 1`` segments. The edits cannot affect every segment,
so a matching name contains at least one unchanged, at about the same position. Joining on
segments therefore finds every match (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
)


def find_fuzzy_matches(
    queries: DataFrame,
    reference: DataFrame,
    blocking_keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Match each ``text`` in ``queries`` to the closest ``text`` in ``reference``.

    Args:
        reference: Must also have ``suggestion``, the value to propose. Ties are broken by the
            smallest suggestion.
        blocking_keys: Columns that must match exactly on both sides.

    Returns:
        The ``blocking_keys``, ``text``, ``distance`` and ``suggestion`` for each text within
        Levenshtein distance ``max_edits`` of a reference text.
    """
    offsets = explode(sequence(lit(-max_edits), lit(max_edits)))
    segment_index = explode(sequence(lit(0), lit(max_edits)))
    segments = (
        reference.select(
            "*", length("text").alias("known_length"), segment_index.alias("part")
        )
        .withColumn("segment", _shifted_segment(lit(0), max_edits))
        .withColumnRenamed("text", "known_text")
    )
    probes = (
        queries.select(*blocking_keys, "text", offsets.alias("growth"))
        .select("*", (length("text") + col("growth")).alias("known_length"))
        .select("*", segment_index.alias("part"))
        .select("*", offsets.alias("shift"))
        .withColumn("segment", _shifted_segment(col("shift"), max_edits))
    )
    return (
        probes.join(segments, [*blocking_keys, "known_length", "part", "segment"])
        .withColumn("distance", levenshtein("text", "known_text", max_edits))
        .filter(col("distance") >= 0)
        .groupBy(*blocking_keys, "text")
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
        .select(*blocking_keys, "text", "best.*")
    )


def _shifted_segment(shift: Column, max_edits: int) -> Column:
    """Return the substring of ``text`` at a known name's segment ``part``, offset by ``shift``."""
    start, end = (
        floor(col("known_length") * (col("part") + step) / (max_edits + 1)).cast("int")
        for step in (0, 1)
    )
    return col("text").substr(greatest(start + shift, lit(0)) + 1, end - start)
