"""What-if pricing scenarios for alternative tiers, rounding tolerances and workbooks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from laneledger.functions.charges import calculate_charge, is_charged, surcharged_total
from laneledger.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    BASE_TOTAL_TYPE,
    LOAD_CHARGE_TYPE,
    subtract_amounts,
    sum_or_zero,
)
from laneledger.functions.tiers import RATE_COLUMNS
from laneledger.functions.weights import weight_band
from laneledger.operators.batches import batch_tiers, batch_billed_weight
from laneledger.operators.lanes import with_lane_rates
from laneledger.operators.loads import aggregate_lane_loads
from laneledger.operators.pricing import apply_pricing_terms
from laneledger.operators.tariffs import (
    amount_at_tariff,
    compute_lane_tariffs,
    with_tariff,
)
from laneledger.sources.tables import read_shipments, read_table, read_terms
from laneledger.sources.workbook import parse_terms
from laneledger.terms import BillingPolicy, PricingTerms

TRIAL_ALLOWANCES = tuple(Decimal(tenths) / 10 for tenths in range(6))


def charges_at_every_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each region's parcels at all six tiers and report the savings per tier."""
    return compute_tier_savings(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def compute_tier_savings(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Return one row per region and tier. ``saving`` covers rows with valid rates at that tier and tier 0."""
    loads = aggregate_lane_loads(parcels, terms.policy).filter(col("weighed_rows") > 0)
    row_count = col("weighed_rows")
    rate = col("rate")
    tier_amount = _amount_at_rate(rate, terms.policy)
    baseline_amount = _amount_at_rate(col("rate_0"), terms.policy)
    return (
        with_lane_rates(loads, terms.lane_rates)
        .filter("has_lane")
        .select("*", posexplode(array(*RATE_COLUMNS)).alias("tier", "rate"))
        .groupBy("pricing_region", "tier")
        .agg(
            sum_or_zero(when(rate.isNotNull(), row_count)).alias("priced_rows"),
            sum_or_zero(when(rate.isNull(), row_count)).alias("bad_rate_rows"),
            sum_or_zero(tier_amount, AMOUNT_TOTAL_TYPE).alias("amount_total"),
            sum_or_zero(
                subtract_amounts(baseline_amount, tier_amount), AMOUNT_TOTAL_TYPE
            ).alias("saving"),
        )
    )


def _amount_at_rate(rate: Column, policy: BillingPolicy) -> Column:
    base_charge = calculate_charge(col("billed_weight"), rate, LOAD_CHARGE_TYPE)
    return coalesce(surcharged_total(base_charge, policy), base_charge)


def rounding_tolerance_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of alternative rounding tolerances on each region's base charges."""
    return simulate_rounding_allowances(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def simulate_rounding_allowances(
    parcels: DataFrame,
    terms: PricingTerms,
    allowances: Sequence[Decimal] = TRIAL_ALLOWANCES,
) -> DataFrame:
    """Return one row per region and allowance. Each scenario rounds all weights, including the maximum."""
    scenarios = []
    for allowance in allowances:
        band = weight_band(
            col("weight"), replace(terms.policy, weight_tolerance=allowance)
        )
        scenarios.append(
            struct(
                lit(allowance).alias("allowance"),
                count_if(band != col("billed_weight")).alias("changed_rows"),
                F.sum(band).alias("trial_weight"),
            )
        )
    loads = aggregate_lane_loads(
        parcels, terms.policy, aggregates=[array(*scenarios).alias("trials")]
    )
    scenario_charge = calculate_charge(
        col("trial_weight"), col("rate_used"), LOAD_CHARGE_TYPE
    )
    return (
        apply_pricing_terms(loads, terms, batch_tiers(parcels, terms))
        .filter(is_charged())
        .select("pricing_region", "rate_used", "base_charge", inline("trials"))
        .groupBy("pricing_region", "allowance")
        .agg(
            sum_or_zero("changed_rows").alias("changed_rows"),
            sum_or_zero(scenario_charge, BASE_TOTAL_TYPE).alias("trial_total"),
            sum_or_zero(scenario_charge - col("base_charge"), BASE_TOTAL_TYPE).alias(
                "difference"
            ),
        )
    )


def new_workbook_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the new workbook would change historical charges for each destination."""
    new_terms = parse_terms(read_table(spark, data_dir, "lookup_sheets"))
    return compare_terms(
        read_shipments(spark, data_dir), read_terms(spark, data_dir), new_terms
    )


def compare_terms(
    parcels: DataFrame, old_terms: PricingTerms, new_terms: PricingTerms
) -> DataFrame:
    """Price every month under both sets of terms and summarize per-parcel changes by destination."""
    priced = _with_pricing_outcome(
        _with_pricing_outcome(parcels, parcels, old_terms, "old"),
        parcels,
        new_terms,
        "new",
    )
    return priced.groupBy("dest").agg(
        count("*").alias("parcel_rows"),
        count_if(col("new_amount") > col("old_amount")).alias("dearer"),
        count_if(col("new_amount") < col("old_amount")).alias("cheaper"),
        sum_or_zero("old_amount", AMOUNT_TOTAL_TYPE).alias("old_total"),
        sum_or_zero("new_amount", AMOUNT_TOTAL_TYPE).alias("new_total"),
        count_if("old_rejected").alias("old_unpriced"),
        count_if("new_rejected").alias("new_unpriced"),
    )


def _with_pricing_outcome(
    df: DataFrame, parcels: DataFrame, terms: PricingTerms, prefix: str
) -> DataFrame:
    billed_weight = batch_billed_weight(parcels, terms.policy, monthly=True)
    with_weight = df.withColumn("billed_weight", billed_weight)
    return with_tariff(
        with_weight, compute_lane_tariffs(parcels, terms, monthly=True), monthly=True
    ).select(
        *df.columns,
        coalesce(amount_at_tariff(), lit(0)).alias(f"{prefix}_amount"),
        coalesce("any_rejected", lit(True)).alias(f"{prefix}_rejected"),
    )
