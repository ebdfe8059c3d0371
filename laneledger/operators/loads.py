"""Pre-aggregation of parcels into loads, to compute totals without pricing every parcel.

A load groups the parcels on a lane that are priced the same way. Charges are proportional to billed
weight, so a load costs exactly the sum of its parcels, and only loads need joining to the lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from laneledger.functions.charges import is_return
from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.batches import batch_keys, batch_tiers, with_billed_weight
from laneledger.operators.pricing import apply_pricing_terms
from laneledger.operators.volumes import compute_region_volumes, with_tier
from laneledger.terms import RETURNED, BillingPolicy, PricingTerms


def aggregate_lane_loads(
    parcels: DataFrame,
    policy: BillingPolicy,
    *,
    monthly: bool = False,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each lane's parcels into one load for returns and one for all other parcels.

    Each load has the total ``billed_weight``, the row count as ``parcel_rows``, the count of
    non-null weights as ``weighed_rows``, and any additional ``aggregates``.
    """
    return (
        with_billed_weight(parcels, policy, monthly=monthly)
        .groupBy(*batch_keys(monthly), *LANE_KEYS, pricing_status())
        .agg(
            count("*").alias("parcel_rows"),
            count("weight").alias("weighed_rows"),
            F.sum("billed_weight").alias("billed_weight"),
            *aggregates,
        )
    )


def pricing_status() -> Column:
    """Normalize ``status`` for pricing: ``RETURNED`` for returns, otherwise null."""
    return when(is_return(), RETURNED).alias("status")


def price_lanes(
    parcels: DataFrame, terms: PricingTerms, *, monthly: bool = False
) -> DataFrame:
    """Price the output of ``aggregate_lane_loads`` using the same rules as ``price_parcels``."""
    loads = aggregate_lane_loads(parcels, terms.policy, monthly=monthly)
    return apply_pricing_terms(
        loads, terms, batch_tiers(parcels, terms, monthly=monthly), monthly=monthly
    )


def price_loads(
    loads: DataFrame, terms: PricingTerms, *, monthly: bool = False
) -> DataFrame:
    """Price stored loads without reading their parcels, summing ``counted`` for region volumes."""
    aggregates = {"parcel_count": F.sum("counted")}
    volumes = compute_region_volumes(
        loads, terms.region_map, batch_keys(monthly), aggregates
    )
    return apply_pricing_terms(
        loads, terms, with_tier(volumes, terms.volume_tiers), monthly=monthly
    )
