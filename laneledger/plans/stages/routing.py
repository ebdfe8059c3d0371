"""Pipeline stages that route priced rows to the regional export files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from laneledger.functions.routing import is_export_region
from laneledger.operators.reshaping import stack
from laneledger.plans.billing.export import (
    get_all_buckets,
    assign_chunks,
    export_billing,
    build_export_rows,
    write_export,
)
from laneledger.plans.billing.pricing import load_priced_shipments
from laneledger.terms import STANDARD_POLICY
from laneledger.workspace import resolve_output_path


def join_suffix_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping and tier report region columns under their suffixed export names."""
    return _load_export_rows(spark, data_dir).select(
        "row_id", "volume_region_x", "volume_region_y"
    )


def bucket_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each priced row with its export bucket."""
    return _load_export_rows(spark, data_dir).select(
        "row_id", "dest_island", "reject_reason", "bucket"
    )


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the priced rows whose region has an export directory."""
    return bucket_label(spark, data_dir).filter(is_export_region(STANDARD_POLICY))


def filter_missing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the priced rows whose export region is null."""
    return bucket_label(spark, data_dir).filter(col("dest_island").isNull())


def count_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per export bucket without writing them. The null bucket is the grand total."""
    bucket_rows = stack(
        [bucket_label(spark, data_dir), get_all_buckets(spark, STANDARD_POLICY)]
    )
    return bucket_rows.rollup("bucket").agg(count("row_id").alias("row_count"))


def order_returns_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers within each bucket, with surcharged returns first."""
    return assign_chunks(spark, data_dir).drop("chunk_no", "file_name")


def write_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the regional files and read back each row's customer name and charges."""
    path = resolve_output_path(spark, output_dir, "export")
    exported = write_export(
        load_priced_shipments(spark, data_dir), path, ["row_id"], STANDARD_POLICY
    )
    return exported.select(
        "bucket", "row_id", "customer_name", "base_charge", "return_charge"
    )


def write_row_capped(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_file: int = 10_000,
) -> DataFrame:
    """Export all rows in smaller files, for recipients who cannot open the default file size."""
    policy = replace(STANDARD_POLICY, rows_per_file=rows_per_file)
    return export_billing(spark, data_dir, output_dir, policy=policy)


def _load_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_export_rows(load_priced_shipments(spark, data_dir), STANDARD_POLICY)
