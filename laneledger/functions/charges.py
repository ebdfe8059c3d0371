"""Expressions for parcel charges by lane and rate. The predicates here never return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from laneledger.functions.numbers import BASE_CHARGE_TYPE, RATE_TYPE
from laneledger.terms import LEAVES_AREA, RETURNED, BillingPolicy

# Reject reasons for parcels that cannot be priced.
NO_LANE = "no_lane"
NO_TIER = "no_tier"
BAD_RATE = "bad_rate"

# The components of total_fee, as originally billed by finance.
FEE_COLUMNS = ("delivery_fee", "cod_fee", "insurance_fee", "rts_fee", "handling_fee")


def is_return() -> Column:
    """Return whether the parcel was returned to sender. The status must match exactly."""
    return col("status").eqNullSafe(RETURNED)


def is_surcharged() -> Column:
    """Return whether the parcel is a return on an out-of-area lane."""
    return is_return() & col("intra_flag").eqNullSafe(LEAVES_AREA)


def is_rejected() -> Column:
    """Return whether the row was rejected because the lookups produced no rate."""
    return col("reject_reason").isNotNull()


def is_charged() -> Column:
    """Return whether the row has a charge, which requires both a rate and a billed weight."""
    return col("rate_used").isNotNull() & col("billed_weight").isNotNull()


def calculate_charge(
    weight: Column, rate: Column, result_type: str = BASE_CHARGE_TYPE
) -> Column:
    """Multiply weight by rate using exact decimal arithmetic."""
    return (weight * rate.cast(RATE_TYPE)).cast(result_type)


def surcharged_total(base_charge: Column, policy: BillingPolicy) -> Column:
    """Compute base charge plus surcharge for a surcharged return, or null for other parcels."""
    return when(
        is_surcharged(), base_charge * lit(policy.return_factor).cast("decimal(3,2)")
    )


def billed_amount() -> Column:
    """Return the amount billed: ``return_charge`` if present, otherwise ``base_charge``."""
    return coalesce("return_charge", "base_charge")


def surcharge() -> Column:
    """Compute the return surcharge portion of a priced row's billed amount."""
    return col("return_charge") - col("base_charge")


def sum_of_fees() -> Column:
    """Compute the expected ``total_fee`` of an extract row, treating null fees as 0."""
    return sum(coalesce(name, lit(0)) for name in FEE_COLUMNS)
