"""Parcel volume and tier trends over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    date_sub,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    trunc,
    when,
)

from laneledger.operators.months import with_previous_month
from laneledger.operators.numbering import get_rows_at_positions
from laneledger.operators.volumes import (
    get_counted_parcels,
    get_positive_thresholds,
    compute_region_volumes,
    with_highest_tier,
)
from laneledger.sources.tables import read_shipments, read_table, read_terms
from laneledger.terms import PricingTerms


def tier_crossing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parcel that reached each tier threshold, per region and billing month."""
    return find_threshold_crossings(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def find_threshold_crossings(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Return the parcel at each reached threshold, ranking by creation time with nulls last."""
    group_keys = ["billing_month", "volume_region"]
    counted_parcels = get_counted_parcels(parcels, terms.region_map).select(
        *group_keys, "created_at", "row_id"
    )
    thresholds = get_positive_thresholds(terms.volume_tiers).distinct()
    crossings = get_rows_at_positions(
        counted_parcels,
        wanted=thresholds.withColumn("position", col("threshold")),
        group=group_keys,
        order=[asc_nulls_last("created_at"), "row_id"],
        block=coalesce(col("created_at").cast("date"), lit(date.max)),
    )
    return crossings.select(*group_keys, "tier", "threshold", "row_id", "created_at")


def tier_movement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track month-over-month changes in each region's volume and tier."""
    return compute_tier_movements(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def compute_tier_movements(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Compute each region's monthly highest tier, ``movement`` and consecutive months at tier."""
    volumes = compute_region_volumes(parcels, terms.region_map, by=["billing_month"])
    tiers = with_highest_tier(volumes, terms.volume_tiers)
    tier = col("tier")
    previous_tier = col("previous.tier")
    movement = (
        when(previous_tier.isNull(), "new")
        .when(tier > previous_tier, "up")
        .when(tier < previous_tier, "down")
        .otherwise("same")
    )
    region_window = Window.partitionBy("volume_region").orderBy("billing_month")
    streak_window = Window.partitionBy("volume_region", "changes").orderBy(
        "billing_month"
    )
    return (
        with_previous_month(tiers, parcels, "volume_region", ["parcel_count", "tier"])
        .withColumn("movement", movement)
        .withColumn("changes", count_if(col("movement") != "same").over(region_window))
        .select(
            *tiers.columns,
            col("previous.parcel_count").alias("previous_count"),
            previous_tier.alias("previous_tier"),
            "movement",
            row_number().over(streak_window).alias("months_at_tier"),
        )
    )


def daily_region_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per region, with a month-to-date total and a 7-day rolling average."""
    return compute_daily_volumes(
        read_shipments(spark, data_dir), read_table(spark, data_dir, "region_map")
    )


def compute_daily_volumes(parcels: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return one row per region and day from its first parcel to its last, zero-filling gaps."""
    day = col("created_on")
    dated_parcels = parcels.filter(
        col("tracking_id").isNotNull() & col("created_at").isNotNull()
    )
    daily_counts = compute_region_volumes(
        dated_parcels.withColumn("created_on", col("created_at").cast("date")),
        region_map,
        ["created_on"],
    )
    region_window = Window.partitionBy("volume_region").orderBy("created_on")
    month_window = Window.partitionBy("volume_region", trunc(day, "month")).orderBy(
        "created_on"
    )
    gap_end_date = coalesce(date_sub("next_busy_day", 1), day)
    exploded_dates = posexplode(sequence(day, gap_end_date))
    return (
        daily_counts.withColumn("next_busy_day", lead(day).over(region_window))
        .select(
            "volume_region", "parcel_count", exploded_dates.alias("lag", "created_on")
        )
        .select(
            "volume_region",
            "created_on",
            when(col("lag") == 0, col("parcel_count"))
            .otherwise(0)
            .alias("parcel_count"),
        )
        .withColumn("month_to_date", F.sum("parcel_count").over(month_window))
        .withColumn(
            "mean_7_days",
            F.sum("parcel_count").over(region_window.rowsBetween(-6, 0)) / 7,
        )
    )
