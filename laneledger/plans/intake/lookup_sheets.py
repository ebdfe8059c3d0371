"""Load the lookup workbook's sheets into tables with the names downstream jobs expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.sinks.tables import write_table
from laneledger.sources.tables import read_table
from laneledger.sources.workbook import (
    TIERS_SHEET,
    extract_lane_rates,
    extract_region_map,
    extract_volume_tiers,
)
from laneledger.workspace import resolve_output_path


def load_lane_rate_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rates sheet as string columns, using its second row as the header."""
    lane_rates = extract_lane_rates(read_table(spark, data_dir, "lookup_sheets"))
    return write_table(
        lane_rates, resolve_output_path(spark, output_dir, "lane_rates.parquet")
    )


def load_volume_tier_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tiers sheet with integer thresholds and return the columns used downstream."""
    tiers = extract_volume_tiers(read_table(spark, data_dir, "lookup_sheets"))
    stored = write_table(
        tiers, resolve_output_path(spark, output_dir, "volume_tiers.parquet")
    )
    return stored.select("row_no", *TIERS_SHEET.headers)


def load_region_map_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distinct (destination, region) pairs from the regions sheet."""
    region_map = extract_region_map(read_table(spark, data_dir, "lookup_sheets"))
    return write_table(
        region_map, resolve_output_path(spark, output_dir, "region_map.parquet")
    )
