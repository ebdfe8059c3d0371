"""Batch-level pricing inputs: volume tiers and weight rounding.

With ``monthly=True`` each ``billing_month`` is a separate batch; otherwise all rows form one batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    struct,
    try_element_at,
)

from laneledger.functions.weights import fully_rounded, round_within_batch
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.volumes import earned_tiers
from laneledger.terms import BillingPolicy, PricingTerms
from laneledger.workspace import materialize


def batch_keys(monthly: bool) -> list[str]:
    """Return the grouping columns that identify a batch."""
    return ["billing_month"] if monthly else []


def batch_tiers(
    parcels: DataFrame, terms: PricingTerms, *, monthly: bool = False
) -> DataFrame:
    """Compute the tier report for joining back to the parcels, with a broadcast hint if small."""
    tiers = earned_tiers(parcels, terms, batch_keys(monthly))
    if monthly:
        return broadcast_if_small(materialize(tiers))
    return broadcast_if_small(tiers, bounded_by=[terms.region_map, terms.volume_tiers])


def max_weights_by_batch(parcels: DataFrame, *, monthly: bool = False) -> DataFrame:
    """Return one row per batch, with its maximum weight as ``heaviest``."""
    return parcels.groupBy(*batch_keys(monthly)).agg(F.max("weight").alias("heaviest"))


def batch_max_weight(parcels: DataFrame, *, monthly: bool = False) -> Column:
    """Return an expression for the maximum weight in the current row's batch of ``parcels``."""
    max_weights = max_weights_by_batch(parcels, monthly=monthly)
    if not monthly:
        return max_weights.scalar()
    # The map stays small because it has only one entry per month.
    by_month = map_from_entries(collect_list(struct("billing_month", "heaviest")))
    return try_element_at(max_weights.select(by_month).scalar(), col("billing_month"))


def batch_billed_weight(
    parcels: DataFrame, policy: BillingPolicy, *, monthly: bool = False
) -> Column:
    """Return an expression for the current row's rounded weight within its batch of ``parcels``."""
    weight = col("weight")
    if policy.round_heaviest:
        return fully_rounded(weight, policy)
    return round_within_batch(
        weight, batch_max_weight(parcels, monthly=monthly), policy
    )


def with_billed_weight(
    parcels: DataFrame, policy: BillingPolicy, *, monthly: bool = False
) -> DataFrame:
    """Add ``billed_weight``, the weight after rounding."""
    return parcels.withColumn(
        "billed_weight", batch_billed_weight(parcels, policy, monthly=monthly)
    )
