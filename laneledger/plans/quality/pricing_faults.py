"""Pricing errors caused by bad lookup data: rejected parcels, join fan-out, region mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, greatest, lit

from laneledger.functions.charges import NO_LANE, is_rejected
from laneledger.functions.numbers import (
    BASE_TOTAL_TYPE,
    FEE_TOTAL_TYPE,
    WEIGHT_TOTAL_TYPE,
    subtract_amounts,
    sum_or_zero,
)
from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.batches import with_billed_weight
from laneledger.operators.loads import price_lanes
from laneledger.operators.pricing import price_parcels, with_match_counts
from laneledger.operators.tariffs import (
    amount_at_tariff,
    compute_lane_tariffs,
    with_tariff,
)
from laneledger.sinks.tables import write_table
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import PricingTerms
from laneledger.workspace import resolve_output_path


def unpriced_lanes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the parcels that cannot be priced, and aggregate them by lane and reason."""
    rejected = find_rejected_parcels(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )
    quarantined = write_table(
        rejected, resolve_output_path(spark, output_dir, "unpriced_parcels")
    )
    return quarantined.groupBy(*LANE_KEYS, "reject_reason").agg(
        count("*").alias("parcels"),
        F.min("row_id").alias("first_row_id"),
        sum_or_zero("weight", WEIGHT_TOTAL_TYPE).alias("total_weight"),
        sum_or_zero("delivery_fee", FEE_TOTAL_TYPE).alias("billed_fees"),
    )


def find_rejected_parcels(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Return one row per parcel and reject reason, deduplicating any lookup join fan-out."""
    rejected = price_parcels(parcels, terms).filter(is_rejected())
    parcel_cols = [
        "row_id",
        "source_file",
        "tracking_id",
        *LANE_KEYS,
        "weight",
        "delivery_fee",
    ]
    return rejected.select(*parcel_cols, "reject_reason").distinct()


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels billed more than once because of duplicate lookup keys."""
    return multiplied_parcels(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def multiplied_parcels(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Return each fanned-out parcel, the lookup at fault and ``excess`` over its largest charge."""
    with_weights = with_billed_weight(parcels, terms.policy)
    matched = with_tariff(
        with_match_counts(with_weights, terms), compute_lane_tariffs(parcels, terms)
    )
    one = lit(1)
    pre_tier_fanout = greatest("region_matches", one) * greatest("lane_matches", one)
    # Check both prices: with a negative weight, the lowest price gives the largest amount.
    max_amount = greatest(
        amount_at_tariff("lowest_price"), amount_at_tariff("highest_price")
    )
    return (
        matched.withColumn("output_rows", coalesce("output_rows", pre_tier_fanout))
        .filter(col("output_rows") > 1)
        .select(
            "row_id",
            "output_rows",
            "region_matches",
            "lane_matches",
            (col("output_rows") > pre_tier_fanout).alias("repeated_thresholds"),
            amount_at_tariff().alias("amount_total"),
            subtract_amounts(amount_at_tariff(), max_amount).alias("excess"),
        )
    )


def region_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the parcels whose volume, pricing and export regions do not match."""
    return summarize_region_mismatches(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def summarize_region_mismatches(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Aggregate rows with a lane by volume, pricing and export region, keeping only mismatches."""
    region_cols = ["volume_region", "pricing_region", "dest_island"]
    volume_region, pricing_region, export_region = map(col, region_cols)
    regions_match = (
        (volume_region == pricing_region) & (pricing_region == export_region)
    ).eqNullSafe(True)
    return (
        price_lanes(parcels, terms)
        .filter(~col("reject_reason").eqNullSafe(NO_LANE) & ~regions_match)
        .groupBy(*region_cols)
        .agg(
            sum_or_zero("parcel_rows").alias("row_count"),
            count_distinct("dest").alias("destinations"),
            sum_or_zero("base_charge", BASE_TOTAL_TYPE).alias("base_total"),
        )
    )
