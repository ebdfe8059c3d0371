"""Parcel weight distributions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from laneledger.functions.numbers import WEIGHT_TOTAL_TYPE, safe_divide, sum_or_zero
from laneledger.functions.weights import in_weight_range, weight_band
from laneledger.operators.joins import broadcast_if_small, null_safe_join
from laneledger.sources.tables import read_shipments
from laneledger.terms import STANDARD_POLICY, BillingPolicy
from laneledger.workspace import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Weights within this distance of a band edge, on either side, count as near the edge.
_EDGE_MARGIN = Decimal("0.1")


def weight_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize parcels by month and weight band, with the weight added or removed by rounding."""
    return compute_band_distribution(read_shipments(spark, data_dir))


def compute_band_distribution(
    parcels: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per month and observed band. All weights are banded, including the maximum."""
    weight, band = col("weight"), col("band")
    month_window = Window.partitionBy("billing_month")
    row_count = F.sum("parcel_rows")
    return (
        parcels.filter(weight.isNotNull())
        .withColumn("band", weight_band(weight, policy))
        .groupBy("billing_month", "band")
        .agg(
            count("*").alias("parcel_rows"),
            sum_or_zero(weight, WEIGHT_TOTAL_TYPE).alias("total_weight"),
            sum_or_zero(when(weight < band, band - weight), WEIGHT_TOTAL_TYPE).alias(
                "weight_added"
            ),
            sum_or_zero(when(weight > band, weight - band), WEIGHT_TOTAL_TYPE).alias(
                "weight_forgiven"
            ),
        )
        .withColumn(
            "cumulative_share",
            row_count.over(month_window.orderBy("band")) / row_count.over(month_window),
        )
    )


def weight_bunching_by_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shippers whose weights cluster just inside the rounding tolerance."""
    return detect_band_edge_bunching(read_shipments(spark, data_dir))


def detect_band_edge_bunching(
    parcels: DataFrame,
    policy: BillingPolicy = STANDARD_POLICY,
    min_under_count: int = 10,
    imbalance_ratio: int = 3,
) -> DataFrame:
    """Count each shipper's weights just under and just over a band edge.

    Unbiased weights fall about equally on both sides. A shipper is ``suspicious`` if its count
    under an edge is at least ``min_under_count`` and exceeds ``imbalance_ratio`` times its count
    over an edge.
    """
    weight = col("weight")
    under_count = col("just_under")
    over_count = col("just_over")
    adjusted_weight = weight - lit(policy.weight_tolerance)
    nearest_band = F.round(adjusted_weight)
    edge_offset = when(
        nearest_band >= policy.minimum_weight, adjusted_weight - nearest_band
    )
    return (
        parcels.filter(col("shipper_id").isNotNull())
        .groupBy("shipper_id")
        .agg(
            count(weight).alias("weighed_rows"),
            count_if(in_weight_range(edge_offset, -_EDGE_MARGIN, Decimal(0))).alias(
                "just_under"
            ),
            count_if(in_weight_range(edge_offset, Decimal(0), _EDGE_MARGIN)).alias(
                "just_over"
            ),
        )
        .filter(under_count + over_count > 0)
        .withColumn(
            "z_score",
            safe_divide(under_count - over_count, sqrt(under_count + over_count)),
        )
        .withColumn(
            "suspicious",
            (under_count >= min_under_count)
            & (under_count > imbalance_ratio * over_count),
        )
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper weight quantiles for each destination."""
    return estimate_weight_quantiles(read_shipments(spark, data_dir))


def estimate_weight_quantiles(parcels: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate weight quantiles per destination, with relative rank error at most ``1 / accuracy``.

    Each estimate is an observed weight. The sketches store doubles, which keep only 15 significant
    digits, so a second pass looks up the exact weight that corresponds to each estimate.
    """
    weights = parcels.select("dest", "weight").dropna(subset="weight")
    weight_double = col("weight").cast("double")
    approx_quantiles = percentile_approx(
        weight_double, [*_QUANTILES.values()], accuracy
    ).alias("estimates")
    estimates = broadcast_if_small(
        materialize(weights.groupBy("dest").agg(approx_quantiles))
    )
    quantile_aggs = (
        F.min(when(weight_double == col("estimates")[index], col("weight"))).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    return (
        null_safe_join(weights, estimates, ["dest"])
        .groupBy("dest")
        .agg(
            count("*").alias("weighed_rows"),
            *quantile_aggs,
            F.max("weight").alias("max_weight"),
        )
    )
