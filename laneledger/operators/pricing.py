"""Pricing: a lane's rate at the earned tier, times the rounded weight, plus the return surcharge.

Charges depend on the regional parcel counts and maximum weight of the whole batch, so always
filter after pricing. With ``monthly=True`` each ``billing_month`` is a separate batch; otherwise
all rows form one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, when

from laneledger.errors import UnpricedParcelsError
from laneledger.functions.charges import (
    BAD_RATE,
    NO_LANE,
    NO_TIER,
    calculate_charge,
    is_rejected,
    surcharged_total,
)
from laneledger.functions.numbers import (
    BASE_CHARGE_TYPE,
    LOAD_CHARGE_TYPE,
    ROUNDED_WEIGHT_TYPE,
    WEIGHT_TYPE,
)
from laneledger.functions.routing import LANE_KEYS
from laneledger.functions.tiers import rate_for_tier
from laneledger.operators.batches import batch_keys, batch_tiers, with_billed_weight
from laneledger.operators.joins import broadcast_if_small, null_safe_join
from laneledger.operators.lanes import count_rows_per_lane, with_lane_rates
from laneledger.operators.volumes import get_dest_region_pairs, with_region
from laneledger.terms import BillingPolicy, PricingTerms

# Output columns that hold a priced row's charges and how they were derived.
CHARGE_COLUMNS = (
    "tier",
    "rate_used",
    "billed_weight",
    "base_charge",
    "return_charge",
    "reject_reason",
)


def price_parcels(
    parcels: DataFrame,
    terms: PricingTerms,
    *,
    monthly: bool = False,
    tiers: DataFrame | None = None,
) -> DataFrame:
    """Price every parcel, returning one row per combination of matching lookup rows.

    Input columns are preserved, and parcels are not shuffled as long as the lookups are small
    enough to broadcast. Rows that cannot be priced are kept with a ``reject_reason``.

    Args:
        parcels: Rows with ``tracking_id``, ``status``, ``weight``, ``origin`` and ``dest``.
        tiers: The parcels' tier report, if already materialized.

    Raises:
        UnpricedParcelsError: The policy is strict and a row has a ``reject_reason``.
    """
    if tiers is None:
        tiers = batch_tiers(parcels, terms, monthly=monthly)
    with_weights = with_billed_weight(parcels, terms.policy, monthly=monthly)
    priced = apply_pricing_terms(with_weights, terms, tiers, monthly=monthly)
    if terms.policy.strict:
        require_all_priced(priced)
    return priced


def apply_pricing_terms(
    df: DataFrame, terms: PricingTerms, tiers: DataFrame, *, monthly: bool = False
) -> DataFrame:
    """Price parcels or loads. ``df`` must have the lane keys, ``status`` and ``billed_weight``."""
    return with_charges(join_lookups(df, terms, tiers, monthly=monthly), terms.policy)


def join_lookups(
    df: DataFrame, terms: PricingTerms, tiers: DataFrame, *, monthly: bool = False
) -> DataFrame:
    """Join the region, lane and tier lookups to resolve rates, keeping the input columns first."""
    joined = with_lane_rates(with_region(df, terms.region_map), terms.lane_rates)
    rated = with_rate(with_earned_tier(joined, tiers, monthly=monthly))
    return rated.select(*dict.fromkeys([*df.columns, *rated.columns]))


def with_match_counts(df: DataFrame, terms: PricingTerms) -> DataFrame:
    """Add ``region_matches`` and ``lane_matches``, the number of matching rows in each lookup."""
    regions = (
        get_dest_region_pairs(terms.region_map)
        .groupBy("dest")
        .count()
        .toDF("dest", "region_matches")
    )
    regions = broadcast_if_small(regions, [terms.region_map])
    lanes = broadcast_if_small(
        count_rows_per_lane(terms.lane_rates, "lane_matches"), [terms.lane_rates]
    )
    joined = null_safe_join(df, regions, ["dest"], "left").join(
        lanes, LANE_KEYS, "left"
    )
    return joined.fillna(0, ["region_matches", "lane_matches"])


def with_earned_tier(
    df: DataFrame, tiers: DataFrame, *, monthly: bool = False
) -> DataFrame:
    """Left join the tier report on the lane's ``pricing_region``.

    This may differ from the region in which the parcel was counted, so the report's
    ``volume_region`` is renamed to ``tier_region``.
    """
    report = tiers.withColumnRenamed("volume_region", "tier_region")
    tier_lookup = report.withColumn("pricing_region", col("tier_region"))
    return df.join(tier_lookup, [*batch_keys(monthly), "pricing_region"], "left")


def with_rate(df: DataFrame) -> DataFrame:
    """Add ``rate_used`` for the row's ``tier``, and a ``reject_reason`` if no rate is available."""
    reason = (
        when(col("has_lane").isNull(), NO_LANE)
        .when(col("tier").isNull(), NO_TIER)
        .when(col("rate_used").isNull(), BAD_RATE)
    )
    return df.withColumn("rate_used", rate_for_tier(col("tier"))).withColumn(
        "reject_reason", reason
    )


def with_charges(df: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Add ``base_charge``, and ``return_charge`` for surcharged returns."""
    is_parcel = dict(df.dtypes)["billed_weight"] in (WEIGHT_TYPE, ROUNDED_WEIGHT_TYPE)
    result_type = BASE_CHARGE_TYPE if is_parcel else LOAD_CHARGE_TYPE
    base_charge = calculate_charge(col("billed_weight"), col("rate_used"), result_type)
    priced = df.withColumn("base_charge", base_charge)
    return priced.withColumn(
        "return_charge", surcharged_total(col("base_charge"), policy)
    )


def require_all_priced(priced: DataFrame) -> None:
    """Raise if any row has a ``reject_reason``, reporting a count and sample parcel per reason."""
    rejections = (
        priced.filter(is_rejected())
        .groupBy("reject_reason")
        .agg(F.count("*"), to_json(F.max(struct("tracking_id", *LANE_KEYS))))
        .collect()
    )
    if rejections:
        details = (
            f"{count} {reason}, such as {parcel}"
            for reason, count, parcel in sorted(rejections)
        )
        raise UnpricedParcelsError(f"Some rows cannot be priced: {'; '.join(details)}")
