"""Expressions that map parcel counts to tiers and tiers to rates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    format_string,
    lit,
    transform,
    when,
)

TOP_TIER = 5
TIERS = range(TOP_TIER + 1)
RATE_COLUMNS = tuple(f"rate_{tier}" for tier in TIERS)
THRESHOLD_COLUMNS = tuple(f"tier_{tier}" for tier in TIERS[1:])


def threshold_array() -> Column:
    """Return the row's five thresholds as an array, lowest tier first."""
    return array(*THRESHOLD_COLUMNS)


def in_volume_band(count: Column, lower: Column, upper: Column) -> Column:
    """Return whether ``count`` is in the half-open range ``[lower, upper)``."""
    return (count >= lower) & (count < upper)


def tier_for_count(count: Column, thresholds: Column) -> Column:
    """Return the first tier whose volume band contains ``count``, defaulting to the top tier.

    A band with a null bound never matches, so a region without thresholds gets the top tier.
    """
    bounds = [thresholds[index] for index in range(TOP_TIER)]
    tier = when(count < bounds[0], 0)
    for tier_number, (lower, upper) in enumerate(pairwise(bounds), start=1):
        tier = tier.when(in_volume_band(count, lower, upper), tier_number)
    return tier.otherwise(TOP_TIER)


def highest_tier_for_count(count: Column) -> Column:
    """Return the highest tier that ``count`` qualifies for across the row's ``threshold_rows``."""
    tiers = transform(
        "threshold_rows", lambda thresholds: tier_for_count(count, thresholds)
    )
    return coalesce(array_max(tiers), lit(TOP_TIER))


def tier_label(tier: Column) -> Column:
    """Return the tier's column header in the rate sheet."""
    return when(tier == 0, "Existing Rate").otherwise(
        format_string("Tier %d Rate", tier)
    )


def rate_for_tier(tier: Column, rate_columns: Sequence[str] = RATE_COLUMNS) -> Column:
    """Select the tier's rate from the row's six rate columns, or null if the tier is null."""
    rate = when(tier == 0, col(rate_columns[0]))
    for tier_number in TIERS[1:]:
        rate = rate.when(tier == tier_number, col(rate_columns[tier_number]))
    return rate
