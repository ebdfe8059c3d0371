"""Data quality checks for the lookup tables, with the number of parcels affected by each issue."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, least, lit, when

from laneledger.functions.numbers import sum_or_zero
from laneledger.functions.routing import LANE_KEYS, has_origin_and_dest, concat_lane_key
from laneledger.functions.tiers import RATE_COLUMNS, THRESHOLD_COLUMNS
from laneledger.operators.joins import broadcast_if_small, null_safe_join, with_counts
from laneledger.operators.lanes import (
    parse_lane_rates,
    count_rows_per_lane,
    with_lane_parcel_count,
)
from laneledger.operators.reshaping import true_condition_names, stack
from laneledger.operators.volumes import (
    get_dest_region_pairs,
    compute_region_volumes,
    with_dest_parcel_count,
)
from laneledger.sources.tables import read_shipments, read_table, read_terms
from laneledger.terms import LEAVES_AREA, WITHIN_AREA, PricingTerms


def validate_lane_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the issues in the lane rates, with the number of parcels affected by each."""
    return with_lane_parcel_count(
        find_lane_issues(read_terms(spark, data_dir)), read_shipments(spark, data_dir)
    )


def find_lane_issues(terms: PricingTerms) -> DataFrame:
    """Return one row per lane and ``issue``, with the affected row count in ``rate_rows``."""
    known_regions = terms.region_map.select(
        col("volume_region").alias("pricing_region"), lit(True).alias("region_is_known")
    ).distinct()
    enriched_rates = null_safe_join(
        parse_lane_rates(terms.lane_rates),
        count_rows_per_lane(terms.lane_rates, "lane_rows"),
        LANE_KEYS,
    ).join(known_regions, "pricing_region", "left")
    rate_cols = [col(name) for name in RATE_COLUMNS]
    intra_flag = col("intra_flag")
    issue_conditions = {
        "missing_key": ~has_origin_and_dest(),
        "repeated_lane": col("lane_rows") > 1,
        "bad_rate": _any_of(rate.isNull() for rate in rate_cols),
        "nonpositive_rate": least(*rate_cols) <= 0,
        "rising_rate": _any_of(
            next_rate > rate for rate, next_rate in pairwise(rate_cols)
        ),
        "odd_flag": intra_flag.isNull() | ~intra_flag.isin(WITHIN_AREA, LEAVES_AREA),
        "unknown_region": col("region_is_known").isNull(),
    }
    issues = enriched_rates.select(
        *LANE_KEYS, explode(true_condition_names(issue_conditions)).alias("issue")
    )
    return issues.groupBy(*LANE_KEYS, "issue").agg(count("*").alias("rate_rows"))


def validate_region_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting and missing entries in the region mapping and tier thresholds."""
    parcels = read_shipments(spark, data_dir)
    terms = read_terms(spark, data_dir)
    return stack(
        [find_destination_issues(parcels, terms), find_region_issues(parcels, terms)]
    )


def find_destination_issues(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Return destinations mapped to multiple regions or a null region, with parcel counts."""
    issue_conditions = {
        "several_regions": col("pairs") > 1,
        "no_region": col("pairs") > col("regions"),
    }
    return _explode_issues(
        with_dest_parcel_count(_count_destination_mappings(terms), parcels),
        "dest",
        issue_conditions,
    )


def find_region_issues(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Return regions with missing, unused, duplicate or invalid thresholds, with parcel counts."""
    threshold_cols = [col(name) for name in THRESHOLD_COLUMNS]
    threshold_stats = terms.volume_tiers.groupBy(
        col("dest_island").alias("volume_region")
    ).agg(
        count("*").alias("threshold_rows"),
        bool_or(_any_of(threshold.isNull() for threshold in threshold_cols)).alias(
            "has_gap"
        ),
        bool_or(
            _any_of(lower >= upper for lower, upper in pairwise(threshold_cols))
        ).alias("is_unordered"),
    )
    mapped_regions = terms.region_map.select(
        "volume_region", lit(True).alias("is_mapped")
    ).distinct()
    regions = mapped_regions.join(threshold_stats, "volume_region", "full").dropna(
        subset="volume_region"
    )
    volumes = compute_region_volumes(
        parcels, terms.region_map, counts={"parcel_rows": count("*")}
    )
    issue_conditions = {
        "no_thresholds": col("threshold_rows").isNull(),
        "unused_thresholds": col("is_mapped").isNull(),
        "repeated_thresholds": col("threshold_rows") > 1,
        "missing_threshold": col("has_gap"),
        "unordered_thresholds": col("is_unordered"),
    }
    return _explode_issues(
        with_counts(regions, volumes, ["volume_region"]),
        "volume_region",
        issue_conditions,
    )


def uncounted_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List destinations with parcels that do not count toward any region's volume."""
    return summarize_uncounted_parcels(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def summarize_uncounted_parcels(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Total the uncounted rows by destination and ``cause``, and the subset with a lane rate."""
    lane_counts = parcels.groupBy(
        *LANE_KEYS, col("tracking_id").isNull().alias("lacks_id")
    ).count()
    mapping_counts = broadcast_if_small(
        _count_destination_mappings(terms), [terms.region_map]
    )
    rate_counts = broadcast_if_small(
        count_rows_per_lane(terms.lane_rates, "rate_rows"), [terms.lane_rates]
    )
    cause = (
        when(col("pairs").isNull(), "unmapped")
        .when(col("regions") == 0, "no_region")
        .when(col("lacks_id"), "no_tracking_id")
    )
    return (
        null_safe_join(lane_counts, mapping_counts, ["dest"], "left")
        .withColumn("cause", cause)
        .dropna(subset="cause")
        .join(rate_counts, LANE_KEYS, "left")
        .groupBy("dest", "cause")
        .agg(
            sum_or_zero("count").alias("parcel_rows"),
            sum_or_zero(when(col("rate_rows") > 0, col("count"))).alias(
                "rows_with_lane"
            ),
        )
    )


def lane_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lanes in the rate table with the lanes in the shipments."""
    return compute_lane_usage(
        read_shipments(spark, data_dir), read_table(spark, data_dir, "lane_rates")
    )


def compute_lane_usage(parcels: DataFrame, lane_rates: DataFrame) -> DataFrame:
    """Return one row per lane in either table, labeled ``unrated``, ``unused`` or ``covered``."""
    monthly_volumes = parcels.groupBy(*LANE_KEYS, "billing_month").agg(
        count("*").alias("parcels"), F.max("created_at").alias("created_at")
    )
    rate_rows = count("is_rate")
    parcel_rows = sum_or_zero("parcels")
    coverage = when(rate_rows == 0, "unrated").when(parcel_rows == 0, "unused")
    return (
        stack(
            [monthly_volumes, lane_rates.select(*LANE_KEYS, lit(True).alias("is_rate"))]
        )
        .filter(concat_lane_key().isNotNull())
        .groupBy(*LANE_KEYS)
        .agg(
            coverage.otherwise("covered").alias("coverage"),
            rate_rows.alias("rate_rows"),
            parcel_rows.alias("parcel_rows"),
            count("billing_month").alias("months_used"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def lane_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct lanes whose origin and destination concatenate to the same key."""
    return find_lane_key_collisions(lane_coverage(spark, data_dir))


def find_lane_key_collisions(lane_usage: DataFrame) -> DataFrame:
    """Return the rows from ``compute_lane_usage`` that share a ``lane_key`` with another lane."""
    # A key of n characters splits in at most n + 1 ways, so the window partitions stay small.
    lanes_per_key = count("*").over(Window.partitionBy("lane_key"))
    return (
        lane_usage.withColumn("lane_key", concat_lane_key())
        .select(
            *LANE_KEYS,
            "lane_key",
            lanes_per_key.alias("lanes_sharing"),
            "rate_rows",
            "parcel_rows",
        )
        .filter(col("lanes_sharing") > 1)
    )


def _count_destination_mappings(terms: PricingTerms) -> DataFrame:
    pairs_by_dest = get_dest_region_pairs(terms.region_map).groupBy("dest")
    return pairs_by_dest.agg(
        count("*").alias("pairs"), count("volume_region").alias("regions")
    )


def _explode_issues(
    df: DataFrame, subject_col: str, issue_conditions: dict[str, Column]
) -> DataFrame:
    issue = explode(true_condition_names(issue_conditions)).alias("issue")
    return df.select(issue, col(subject_col).alias("subject"), "parcel_rows")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
