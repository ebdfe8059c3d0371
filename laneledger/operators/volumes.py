"""Aggregate parcel volume per region and assign volume tiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, posexplode

from laneledger.functions.tiers import (
    highest_tier_for_count,
    threshold_array,
    tier_for_count,
    tier_label,
)
from laneledger.operators.joins import broadcast_if_small, null_safe_join
from laneledger.terms import PricingTerms


def get_dest_region_pairs(region_map: DataFrame) -> DataFrame:
    """Return distinct (destination, region) pairs. A destination may map to several regions."""
    return region_map.select("dest", "volume_region").distinct()


def with_region(df: DataFrame, region_map: DataFrame) -> DataFrame:
    """Left join ``volume_region`` on destination: one row per matching region, null if none."""
    dest_regions = broadcast_if_small(
        get_dest_region_pairs(region_map), bounded_by=[region_map]
    )
    return null_safe_join(df, dest_regions, ["dest"], "left")


def join_volume_regions(df: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return each row once per region its destination maps to, dropping rows with no region."""
    return with_region(df, region_map).filter(col("volume_region").isNotNull())


def get_counted_parcels(parcels: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return the rows that count toward each region's volume: those with a tracking id."""
    return join_volume_regions(
        parcels.filter(col("tracking_id").isNotNull()), region_map
    )


def with_dest_parcel_count(df: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add ``parcel_rows``, the parcel count for each row's ``dest``, using a null-safe join."""
    dest_counts = parcels.groupBy("dest").agg(count("*").alias("parcel_rows"))
    return null_safe_join(df, dest_counts, ["dest"], "left").fillna(0, ["parcel_rows"])


def compute_region_volumes(
    parcels: DataFrame,
    region_map: DataFrame,
    by: Sequence[str] = (),
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count parcels grouped by ``volume_region`` and the ``by`` columns.

    Parcels are pre-aggregated by destination, so only those counts are joined to the lookup.

    Args:
        counts: Additive aggregates, keyed by output column name. Defaults to ``parcel_count``,
            the number of rows with a tracking id, including duplicates and returns.
    """
    counts = counts or {"parcel_count": count("tracking_id")}
    dest_counts = parcels.groupBy(*by, "dest").agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    return (
        join_volume_regions(dest_counts, region_map)
        .groupBy(*by, "volume_region")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def with_thresholds(volumes: DataFrame, volume_tiers: DataFrame) -> DataFrame:
    """Left join each region to its threshold rows; regions without any get nulls."""
    join_condition = col("volume_region") == col("dest_island")
    return volumes.join(broadcast_if_small(volume_tiers), join_condition, "left")


def with_threshold_rows(volumes: DataFrame, volume_tiers: DataFrame) -> DataFrame:
    """Add the ``threshold_rows`` array for ``highest_tier_for_count``, avoiding join fan-out."""
    region_thresholds = volume_tiers.groupBy(
        col("dest_island").alias("volume_region")
    ).agg(collect_set(threshold_array()).alias("threshold_rows"))
    return volumes.join(
        broadcast_if_small(region_thresholds, [volume_tiers]), "volume_region", "left"
    )


def with_highest_tier(volumes: DataFrame, volume_tiers: DataFrame) -> DataFrame:
    """Add the highest ``tier`` that ``parcel_count`` reaches across the region's threshold rows."""
    tier = highest_tier_for_count(col("parcel_count")).alias("tier")
    return with_threshold_rows(volumes, volume_tiers).select(*volumes.columns, tier)


def get_positive_thresholds(volume_tiers: DataFrame) -> DataFrame:
    """Unpivot positive thresholds into rows of ``volume_region``, ``tier`` and ``threshold``."""
    return (
        volume_tiers.select(
            "dest_island", posexplode(threshold_array()).alias("at", "threshold")
        )
        .filter(col("threshold") > 0)
        .select(
            col("dest_island").alias("volume_region"),
            (col("at") + 1).alias("tier"),
            "threshold",
        )
    )


def with_tier(volumes: DataFrame, volume_tiers: DataFrame) -> DataFrame:
    """Join the thresholds and derive ``tier`` and ``tier_label`` from ``parcel_count``."""
    return (
        with_thresholds(volumes, volume_tiers)
        .withColumn("tier", tier_for_count(col("parcel_count"), threshold_array()))
        .withColumn("tier_label", tier_label(col("tier")))
    )


def earned_tiers(
    parcels: DataFrame, terms: PricingTerms, by: Sequence[str] = ()
) -> DataFrame:
    """Build the tier report: one row per region and threshold row, for regions with parcels."""
    return with_tier(
        compute_region_volumes(parcels, terms.region_map, by), terms.volume_tiers
    )
