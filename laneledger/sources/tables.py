"""Readers for loaded tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.errors import InputError
from laneledger.filesystem import escape_glob, exists
from laneledger.operators.reshaping import create_local_df
from laneledger.sources.csv_lines import CsvLines, lines_from_table
from laneledger.sources.layout import TABLE_SCHEMAS
from laneledger.terms import STANDARD_POLICY, BillingPolicy, PricingTerms

# By default, a file stream skips files more than a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(get_table_path(data_dir, name))
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, get_table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return create_local_df(spark, [], TABLE_SCHEMAS[name])


def get_first_arrivals(arrival_log: DataFrame) -> DataFrame:
    """Return the earliest ``received_at`` for each ``file_name`` in the arrival log."""
    return arrival_log.groupBy("file_name").agg(
        F.min("received_at").alias("received_at")
    )


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finance extract."""
    return read_table(spark, data_dir, "shipments")


def read_billing_files(spark: SparkSession, data_dir: str) -> CsvLines:
    """Read the raw billing file records from the ``billing_lines`` table."""
    return lines_from_table(read_table(spark, data_dir, "billing_lines"))


def read_terms(
    spark: SparkSession, data_dir: str, policy: BillingPolicy = STANDARD_POLICY
) -> PricingTerms:
    """Read the region, volume tier and lane rate lookup tables."""
    return PricingTerms(
        region_map=read_table(spark, data_dir, "region_map"),
        volume_tiers=read_table(spark, data_dir, "volume_tiers"),
        lane_rates=read_table(spark, data_dir, "lane_rates"),
        policy=policy,
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    if escape_glob(data_dir) != data_dir:
        raise InputError(
            f"A stream would read files twice under a path with wildcards: {data_dir}"
        )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # A file stream's literal path must be a directory. Use a glob so a single file also works.
    glob_pattern = get_table_path(data_dir, f"{{{name}}}")
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    ).parquet(glob_pattern)
