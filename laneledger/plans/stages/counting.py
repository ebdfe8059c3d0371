"""Pipeline stages that aggregate parcels into the tier report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.volumes import (
    earned_tiers,
    get_dest_region_pairs,
    compute_region_volumes,
    with_dest_parcel_count,
    with_region,
    with_thresholds,
)
from laneledger.plans.billing.headings import FINANCE_HEADERS
from laneledger.plans.billing.pricing import TIER_REPORT_ORDER
from laneledger.sinks.csv_files import write_report
from laneledger.sources.tables import read_shipments, read_table, read_terms
from laneledger.workspace import resolve_output_path


def select_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shipment columns used for pricing."""
    shipments = read_shipments(spark, data_dir)
    return shipments.select("row_id", "tracking_id", "status", "weight", *LANE_KEYS)


def distinct_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct destination-region pairs with their shipment counts."""
    pairs = get_dest_region_pairs(read_table(spark, data_dir, "region_map"))
    return with_dest_parcel_count(pairs, read_shipments(spark, data_dir))


def join_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment to its volume regions."""
    joined = with_region(
        read_shipments(spark, data_dir), read_table(spark, data_dir, "region_map")
    )
    return joined.select("row_id", "dest", "volume_region")


def count_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each region's shipments that have a tracking ID."""
    region_map = read_table(spark, data_dir, "region_map")
    return compute_region_volumes(read_shipments(spark, data_dir), region_map)


def join_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each region's parcel count to its tier thresholds."""
    volume_tiers = read_table(spark, data_dir, "volume_tiers")
    return with_thresholds(count_by_region(spark, data_dir), volume_tiers)


def assign_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each region a tier based on its parcel count."""
    return _load_earned_tiers(spark, data_dir).select(
        "volume_region", "parcel_count", "tier", "tier_label"
    )


def sort_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the tier report by region."""
    return _load_earned_tiers(spark, data_dir).orderBy(*TIER_REPORT_ORDER)


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the tier report columns to the headers used by finance."""
    return (
        _load_earned_tiers(spark, data_dir)
        .drop("tier")
        .withColumnsRenamed(FINANCE_HEADERS)
    )


def write_tier_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tier report as CSV and return the file's contents."""
    path = resolve_output_path(spark, output_dir, "tier_report")
    return write_report(_load_earned_tiers(spark, data_dir), path, TIER_REPORT_ORDER)


def _load_earned_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return earned_tiers(read_shipments(spark, data_dir), read_terms(spark, data_dir))
