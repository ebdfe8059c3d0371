"""Weight rounding rules for billing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest, lit, when

from laneledger.functions.numbers import ROUNDED_WEIGHT_TYPE, WEIGHT_TYPE
from laneledger.terms import BillingPolicy


def weight_band(weight: Column, policy: BillingPolicy) -> Column:
    """Return the integer weight band: by default 1 for weights up to 1.3, 2 up to 2.3, etc."""
    rounded = ceil(weight - lit(policy.weight_tolerance)).cast("bigint")
    return when(weight.isNotNull(), greatest(rounded, lit(policy.minimum_weight)))


def fully_rounded(weight: Column, policy: BillingPolicy) -> Column:
    """Round a weight to its band, as a decimal, regardless of other weights in the batch."""
    return weight_band(weight, policy).cast(ROUNDED_WEIGHT_TYPE)


def round_within_batch(
    weight: Column, max_weight: Column, policy: BillingPolicy
) -> Column:
    """Round a weight to its band, or keep it as is if the band exceeds the batch's max weight."""
    band = weight_band(weight, policy)
    return when(band <= max_weight, band.cast(WEIGHT_TYPE)).otherwise(weight)


def in_weight_range(weight: Column, lower: Decimal, upper: Decimal) -> Column:
    """Return whether ``weight`` is in ``(lower, upper]``, the convention used by weight bands."""
    return (weight > lit(lower)) & (weight <= lit(upper))
