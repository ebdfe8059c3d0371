"""Profiling and reconciliation reports that finance uses to validate a billing run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from laneledger.filesystem import escape_glob
from laneledger.functions.numbers import sum_or_zero
from laneledger.functions.routing import LANE_KEYS, UNPRICED, UNROUTED, assign_bucket
from laneledger.operators.batches import batch_tiers
from laneledger.operators.lanes import count_rows_per_lane
from laneledger.operators.pricing import join_lookups, with_match_counts
from laneledger.operators.profiling import profile_tables
from laneledger.operators.volumes import earned_tiers
from laneledger.sources.tables import read_shipments, read_terms, get_table_path
from laneledger.terms import PricingTerms

_INPUT_TABLES = ("shipments", "region_map", "volume_tiers", "lane_rates")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type, row count and non-null count of each column in the four raw input tables."""
    paths = {
        name: escape_glob(get_table_path(data_dir, name)) for name in _INPUT_TABLES
    }
    return profile_tables(
        {name: spark.read.parquet(path) for name, path in paths.items()}
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row reconciliation of row counts at input, after each lookup and at export."""
    return reconcile_row_counts(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def reconcile_row_counts(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Reconcile a batch. It is ``balanced`` if each parcel is exported exactly once, to a region.

    All parcels on a lane match the same lookup rows, so the lookups are joined at lane grain and
    the results are weighted by parcel count.
    """
    bucket = assign_bucket(terms.policy)
    lanes = with_match_counts(count_rows_per_lane(parcels, "parcel_rows"), terms)
    lane_counts = (
        join_lookups(lanes, terms, batch_tiers(parcels, terms))
        .groupBy(*LANE_KEYS, "parcel_rows", "region_matches", "lane_matches")
        .agg(
            count("*").alias("outputs"),
            count_if(~bucket.isin(UNROUTED, UNPRICED)).alias("routed"),
            count_if(bucket == UNROUTED).alias("unrouted"),
            count_if(bucket == UNPRICED).alias("unpriced"),
        )
    )
    region_fanout = greatest("region_matches", lit(1))
    missing_threshold_count = earned_tiers(parcels, terms).select(
        count_if(col("dest_island").isNull())
    )
    output_rows = col("output_rows")
    return lane_counts.agg(
        _rows(lit(1)).alias("input_rows"),
        _rows(region_fanout).alias("mapped_rows"),
        _rows(region_fanout * greatest("lane_matches", lit(1))).alias("lane_rows"),
        _rows(col("outputs")).alias("output_rows"),
        _rows(col("routed")).alias("routed_rows"),
        _rows(col("unrouted")).alias("unrouted_rows"),
        _rows(col("unpriced")).alias("unpriced_rows"),
        _rows(when(col("outputs") > 1, 1)).alias("multiplied_parcels"),
    ).withColumns(
        {
            "regions_without_thresholds": missing_threshold_count.scalar(),
            "balanced": (output_rows == col("input_rows"))
            & (output_rows == col("routed_rows")),
        }
    )


def _rows(rows_per_parcel: Column) -> Column:
    return sum_or_zero(col("parcel_rows") * rows_per_parcel)
