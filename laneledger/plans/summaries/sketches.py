"""Approximate distinct counts and heavy-hitter detection using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    when,
    xxhash64,
)

from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.reshaping import stack
from laneledger.operators.volumes import join_volume_regions
from laneledger.sinks.tables import overwrite_months
from laneledger.sources.tables import read_shipments, read_table
from laneledger.workspace import materialize, resolve_output_path

# 2**14 registers give an 8 KB sketch with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Number of hash buckets used to count (shipper, lane) keys.
_NUM_COUNTERS = 2**16


def approx_distinct_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store sketches per region and month, and estimate distinct parcels and shippers from them.

    A row with a null ``billing_month`` covers all months.
    """
    region_map = read_table(spark, data_dir, "region_map")
    sketches = volume_sketches(read_shipments(spark, data_dir), region_map)
    stored_sketches = overwrite_months(
        sketches, resolve_output_path(spark, output_dir, "volume_sketches")
    )
    grouping_sets = (["volume_region", "billing_month"], ["volume_region"])
    return stack(
        estimate_distinct(stored_sketches, group_cols) for group_cols in grouping_sets
    )


def volume_sketches(parcels: DataFrame, region_map: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and HyperLogLog sketches of the IDs per region and month."""
    return (
        join_volume_regions(parcels, region_map)
        .groupBy("volume_region", "billing_month")
        .agg(
            count("*").alias("row_count"),
            _hll_sketch("tracking_id").alias("parcel_sketch"),
            _hll_sketch("shipper_id").alias("shipper_sketch"),
        )
    )


def estimate_distinct(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from ``volume_sketches`` and estimate the distinct IDs per group."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("parcel_sketch")).alias("distinct_parcels"),
        hll_sketch_estimate(hll_union_agg("shipper_sketch")).alias("distinct_shippers"),
    )


def _hll_sketch(col_name: str) -> Column:
    # Hash the values first, because HLL sketches ignore empty strings.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_LG_CONFIG_K
    )


def approx_heavy_shipper_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shipper and lane combinations with enough volume for a dedicated rate."""
    return find_heavy_hitter_shipper_lanes(read_shipments(spark, data_dir))


def find_heavy_hitter_shipper_lanes(
    parcels: DataFrame, support_denominator: int = 5_000
) -> DataFrame:
    """Return the (shipper, lane) keys found in at least ``1 / support_denominator`` of the rows.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket always
    meets the threshold, so the second pass groups only the rows in such buckets. This avoids
    shuffling millions of rare keys, and the returned counts are exact.
    """
    key_cols = ["shipper_id", *LANE_KEYS]
    hashed_rows = parcels.dropna(subset=key_cols).select(
        *key_cols, pmod(xxhash64(*key_cols), lit(_NUM_COUNTERS)).alias("counter")
    )
    bucket_counts = materialize(hashed_rows.groupBy("counter").count())
    total_rows = bucket_counts.select(F.sum("count")).scalar()
    is_heavy_hitter = col("count") * support_denominator >= total_rows
    return (
        hashed_rows.join(
            broadcast_if_small(bucket_counts.filter(is_heavy_hitter), [bucket_counts]),
            "counter",
            "left_semi",
        )
        .groupBy(*key_cols)
        .count()
        .filter(is_heavy_hitter)
        .withColumnRenamed("count", "estimated_rows")
        .withColumn("total_rows", total_rows)
    )
