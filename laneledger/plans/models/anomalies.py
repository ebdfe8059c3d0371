"""Anomaly scores for ranking likely billing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    ln,
    log2,
    sqrt,
    struct,
    when,
)

from laneledger.functions.charges import sum_of_fees
from laneledger.functions.numbers import safe_divide
from laneledger.operators.peers import compute_peer_stats, with_peer_stats
from laneledger.sources.tables import read_shipments

# List fees increase per half unit of weight, rounded up.
_LIST_BINS_PER_UNIT = 2

# Lower bound on the spread, so small deviations in zero-variance peer groups do not score high.
_MIN_SPREAD = 0.2

# An unexpectedly non-positive value is scored as the expected value divided by this factor.
_MAX_DEVIATION_FACTOR = 100


def billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a combined anomaly score for each parcel from its weight, size, route and fees."""
    return score_anomalies(read_shipments(spark, data_dir))


def score_anomalies(parcels: DataFrame) -> DataFrame:
    """Score each parcel on weight vs. size class, fee vs. route, and total vs. sum of fees.

    Each signal is a signed z-score based on medians and quartiles, which are robust to the
    billing errors themselves. ``anomaly_score`` is the Euclidean norm of the signals; scores of
    about 4 or more warrant review. ``main_signal`` names the signal with the largest magnitude.
    """
    weight = col("weight")
    fee = col("delivery_fee")
    weight_bin = when(weight > 0, ceil(weight * _LIST_BINS_PER_UNIT))
    size_keys = [col("parcel_size_id")]
    route_keys = [
        col("to_zone"),
        col("from_zone"),
        col("service_level"),
        ceil(log2(weight_bin)),
    ]
    with_size_stats = with_peer_stats(
        parcels, compute_peer_stats(parcels, weight, size_keys), size_keys, "by_size"
    )
    with_route_stats = with_peer_stats(
        with_size_stats,
        compute_peer_stats(parcels, safe_divide(fee, weight_bin), route_keys),
        route_keys,
        "by_route",
    )

    typical_weight = col("by_size.median")
    typical_fee = col("by_route.median") * weight_bin
    signals = {
        "weight_for_size": _log_z_score(weight, typical_weight, col("by_size.spread")),
        "fee_for_route": _log_z_score(fee, typical_fee, col("by_route.spread")),
        "total_for_fees": _log_z_score(col("total_fee"), sum_of_fees(), lit(0.0)),
    }
    score = sqrt(sum(col(name) ** 2 for name in signals))
    magnitudes = (
        struct(F.abs(name).alias("size"), lit(name).alias("name")) for name in signals
    )
    return with_route_stats.select(
        "row_id",
        "tracking_id",
        weight,
        typical_weight.alias("typical_weight"),
        fee,
        typical_fee.alias("typical_fee"),
        *(signal.alias(name) for name, signal in signals.items()),
    ).withColumns(
        {
            "anomaly_score": score,
            "main_signal": when(score > 0, greatest(*magnitudes)["name"]),
        }
    )


def _log_z_score(value: Column, expected: Column, spread: Column) -> Column:
    """Return the log-scale z-score of ``value`` against ``expected``, or 0 if either is null."""
    is_unexpected_nonpositive = (value <= 0) & (expected > 0)
    ratio = when(is_unexpected_nonpositive, 1 / _MAX_DEVIATION_FACTOR).otherwise(
        safe_divide(value, expected)
    )
    return coalesce(ln(ratio) / greatest(spread, lit(_MIN_SPREAD)), lit(0.0))
