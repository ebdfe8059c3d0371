"""Baseline statistics for hierarchical peer groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    lit,
    ln,
    percentile,
    posexplode,
    struct,
    xxhash64,
)

from laneledger.operators.joins import broadcast_if_small
from laneledger.workspace import materialize

# Log-scale bins one percent wide keep each group's histogram to a few thousand entries.
_BINS_PER_LOG_UNIT = 100

# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def compute_peer_stats(
    samples: DataFrame, value: Column, features: Sequence[Column], min_peers: int = 5
) -> DataFrame:
    """Estimate the ``median`` and log-scale ``spread`` of a positive value for each peer group.

    Each prefix of ``features``, including the empty one, defines a grouping level. Null is a
    regular feature value. Groups on more than one feature need at least ``min_peers`` samples.
    """
    log_bin = F.round(ln(value) * _BINS_PER_LOG_UNIT).cast("int").alias("step")
    names = [f"trait_{index}" for index in range(len(features))]
    histogram = (
        samples.filter(value > 0)
        .groupBy(
            *(feature.alias(name) for feature, name in zip(features, names)), log_bin
        )
        .count()
    )
    groups = posexplode(array(*_build_peer_group_keys([col(name) for name in names])))
    q1, q2, q3 = (col("quartiles")[index] / _BINS_PER_LOG_UNIT for index in range(3))
    stats = struct(
        exp(q2).alias("median"), ((q3 - q1) / _STANDARD_NORMAL_IQR).alias("spread")
    )
    return materialize(
        histogram.select(groups.alias("shared_traits", "peer_group"), "step", "count")
        .groupBy("shared_traits", "peer_group")
        .agg(
            F.sum("count").alias("peers"),
            percentile("step", [0.25, 0.5, 0.75], col("count")).alias("quartiles"),
        )
        .filter((col("peers") >= min_peers) | (col("shared_traits") <= 1))
        .select("peer_group", stats.alias("norm"))
    )


def with_peer_stats(
    df: DataFrame, peer_stats: DataFrame, features: Sequence[Column], output_col: str
) -> DataFrame:
    """Add the most specific matching peer group's stats as the struct ``output_col``, or null."""
    global_key, *group_keys = _build_peer_group_keys(features)
    global_stats = peer_stats.filter(col("peer_group") == global_key).select("norm")
    result = df.withColumn(output_col, global_stats.scalar())
    lookup = broadcast_if_small(peer_stats)
    for group_key in group_keys:
        result = (
            result.withColumn("peer_group", group_key)
            .join(lookup, "peer_group", "left")
            .select(*df.columns, coalesce("norm", output_col).alias(output_col))
        )
    return result


def _build_peer_group_keys(features: Sequence[Column]) -> list[Column]:
    """Build a hash key for each prefix of ``features``, starting with the empty prefix."""
    keys = [lit(0).cast("bigint")]
    for feature in features:
        keys.append(xxhash64(keys[-1], feature))
    return keys
