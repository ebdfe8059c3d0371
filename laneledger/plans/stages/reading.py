"""Pipeline stages that parse raw text into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, posexplode, size

from laneledger.functions.csv_cells import all_cells_null, parse_header
from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.joins import with_counts
from laneledger.operators.lanes import with_lane_parcel_count
from laneledger.operators.reshaping import stack
from laneledger.operators.volumes import earned_tiers, with_dest_parcel_count
from laneledger.sources.extract import (
    MAX_KEPT_COLUMNS,
    accepted_records,
    align_records,
    parse_record_cells,
)
from laneledger.sources.tables import read_billing_files, read_shipments, read_table
from laneledger.sources.workbook import (
    TIERS_SHEET,
    extract_lane_rates,
    extract_region_rows,
    parse_terms,
)


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use each file's first record as its header and count the non-null values per column."""
    billing_files = read_billing_files(spark, data_dir)
    header_names = posexplode(parse_header(col("line_text"))).alias(
        "position", "header"
    )
    non_null_counts = (
        parse_record_cells(billing_files)
        .select("file_name", posexplode("cells").alias("position", "cell"))
        .groupBy("file_name", "position")
        .agg(count("cell").alias("filled_cells"))
    )
    return with_counts(
        billing_files.headers.select("file_name", header_names),
        non_null_counts,
        ["file_name", "position"],
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the billing records whose cells are all null."""
    records = parse_record_cells(read_billing_files(spark, data_dir))
    return records.filter(~all_cells_null(col("cells"))).select(
        "file_name", "line_no", "line_text"
    )


def select_leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values kept and dropped per record by the ``MAX_KEPT_COLUMNS`` limit."""
    kept_count = size(array_compact(F.slice("cells", 1, MAX_KEPT_COLUMNS)))
    return parse_record_cells(read_billing_files(spark, data_dir)).select(
        "file_name",
        "line_no",
        kept_count.alias("kept_values"),
        (size(array_compact("cells")) - kept_count).alias("cropped_values"),
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded shipments with the raw files by column name, regardless of file layout."""
    common_cols = ["source_file", "tracking_id", "status", "weight", *LANE_KEYS]
    raw_parcels = _load_raw_parcels(spark, data_dir).withColumnRenamed(
        "file_name", "source_file"
    )
    shipments = read_shipments(spark, data_dir)
    return stack(
        [
            shipments.select(*common_cols, "row_id"),
            raw_parcels.select("line_no", *common_cols),
        ]
    )


def scan_lookup_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region tiers for the raw parcels using the workbook's two typed sheets."""
    terms = parse_terms(read_table(spark, data_dir, "lookup_sheets"))
    tiers = earned_tiers(_load_raw_parcels(spark, data_dir), terms)
    return tiers.select("volume_region", "parcel_count", *TIERS_SHEET.headers, "tier")


def scan_lookup_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rates sheet as text and add each lane's parcel count from the raw files."""
    lane_rates = extract_lane_rates(read_table(spark, data_dir, "lookup_sheets"))
    return with_lane_parcel_count(lane_rates, _load_raw_parcels(spark, data_dir))


def select_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select destination and region from the regions sheet by position, with shipment counts."""
    region_rows = extract_region_rows(read_table(spark, data_dir, "lookup_sheets"))
    return with_dest_parcel_count(region_rows, read_shipments(spark, data_dir))


def _load_raw_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_records(align_records(read_billing_files(spark, data_dir)))
