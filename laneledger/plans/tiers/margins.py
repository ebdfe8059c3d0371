"""Tier threshold margins and sensitivity analysis by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    lit,
    when,
)

from laneledger.functions.charges import is_return
from laneledger.functions.numbers import safe_divide
from laneledger.functions.tiers import (
    THRESHOLD_COLUMNS,
    highest_tier_for_count,
    threshold_array,
)
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.numbering import number_rows
from laneledger.operators.reshaping import explode_variants
from laneledger.operators.volumes import (
    get_counted_parcels,
    earned_tiers,
    join_volume_regions,
    with_threshold_rows,
)
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import COMPLETED, PricingTerms
from laneledger.workspace import materialize


def next_tier_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's parcel shortfall to the next tier and margin above its current one."""
    return compute_tier_gaps(
        earned_tiers(read_shipments(spark, data_dir), read_terms(spark, data_dir))
    )


def compute_tier_gaps(tiers: DataFrame) -> DataFrame:
    """Compute the gaps from each tier report row's count to the thresholds above and below it."""
    parcel_count = col("parcel_count")
    tier = col("tier")
    higher_tiers = (
        when((tier < tier_number) & (col(threshold_col) > parcel_count), tier_number)
        for tier_number, threshold_col in enumerate(THRESHOLD_COLUMNS, start=1)
    )
    return tiers.withColumn("next_tier", coalesce(*higher_tiers)).select(
        "volume_region",
        "parcel_count",
        "tier",
        "next_tier",
        (get(threshold_array(), col("next_tier") - 1) - parcel_count).alias(
            "parcels_short"
        ),
        (parcel_count - get(threshold_array(), tier - 1)).alias("cushion"),
    )


def tier_count_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a region's tier depends on duplicate, returned or non-completed parcels."""
    return recount_regions(read_shipments(spark, data_dir), read_terms(spark, data_dir))


def recount_regions(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Compute each region's count and highest tier as billed and under three stricter rules."""
    tracking_id = col("tracking_id")
    counting_rules = {
        "as_billed": count(tracking_id),
        "distinct_ids": count_distinct(tracking_id),
        "without_returns": count(when(~is_return(), tracking_id)),
        "completed_only": count(when(col("status") == COMPLETED, tracking_id)),
    }
    region_counts = (
        join_volume_regions(parcels, terms.region_map)
        .groupBy("volume_region")
        .agg(*(count_expr.alias(rule) for rule, count_expr in counting_rules.items()))
    )
    rule_variants = explode_variants(
        {"counting_rule": lit(rule), "parcel_count": col(rule)}
        for rule in counting_rules
    )
    tier = highest_tier_for_count(col("parcel_count"))
    return (
        with_threshold_rows(region_counts, terms.volume_tiers)
        .select("volume_region", "threshold_rows", "as_billed", rule_variants)
        .withColumn("tier", tier)
        .withColumn(
            "tier_change", col("tier") - highest_tier_for_count(col("as_billed"))
        )
        .drop("threshold_rows", "as_billed")
    )


def shipper_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's shippers by volume and compute the region's tier without each shipper."""
    return rank_shippers(read_shipments(spark, data_dir), read_terms(spark, data_dir))


def rank_shippers(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Return one row per region and shipper. Null shippers count only toward the region total."""
    parcel_count = col("parcel_count")
    rank = col("shipper_rank")
    region_count = col("region_count")
    volumes = materialize(
        get_counted_parcels(parcels, terms.region_map)
        .groupBy("volume_region", "shipper_id")
        .agg(count("*").alias("parcel_count"))
    )
    known_shippers = volumes.dropna(subset="shipper_id")
    ranked = number_rows(
        known_shippers,
        ["volume_region"],
        [parcel_count.desc(), "shipper_id"],
        "shipper_rank",
    )
    running_totals = broadcast_if_small(
        _compute_cumulative_shipper_sizes(volumes), bounded_by=[volumes]
    )
    cumulative_parcels = (
        col("their_parcels") - (col("at_least_as_large") - rank) * parcel_count
    )
    return with_threshold_rows(
        ranked.join(running_totals, ["volume_region", "parcel_count"]),
        terms.volume_tiers,
    ).select(
        *ranked.columns,
        safe_divide(cumulative_parcels, region_count).alias("cumulative_share"),
        highest_tier_for_count(region_count).alias("tier"),
        highest_tier_for_count(region_count - parcel_count).alias("tier_without"),
    )


def _compute_cumulative_shipper_sizes(volumes: DataFrame) -> DataFrame:
    """Compute running totals of shippers and parcels per region, by descending shipper volume.

    The window runs over distinct volumes rather than shippers to keep its partitions small:
    n parcels allow at most about sqrt(2n) distinct volumes.
    """
    region_window = Window.partitionBy("volume_region")
    cumulative_window = region_window.orderBy(desc("parcel_count"))
    parcel_count = col("parcel_count")
    shipper_count = col("shippers")
    return (
        volumes.groupBy("volume_region", "parcel_count")
        .agg(
            count("shipper_id").alias("shippers"), F.sum(parcel_count).alias("parcels")
        )
        .select(
            "volume_region",
            "parcel_count",
            F.sum(shipper_count).over(cumulative_window).alias("at_least_as_large"),
            F.sum(shipper_count * parcel_count)
            .over(cumulative_window)
            .alias("their_parcels"),
            F.sum("parcels").over(region_window).alias("region_count"),
        )
    )
