"""Rates for relaying a parcel over multi-leg routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.graphs import find_shortest_paths
from laneledger.operators.lanes import get_lowest_existing_rates, with_lane_parcel_count
from laneledger.sources.tables import read_shipments, read_table


def cheapest_relay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost path for each city pair and add the pair's parcel count."""
    relay_rates = compute_relay_rates(read_table(spark, data_dir, "lane_rates"))
    return with_lane_parcel_count(relay_rates, read_shipments(spark, data_dir))


def compute_relay_rates(lane_rates: DataFrame) -> DataFrame:
    """Return the lowest path cost for each pair of connected cities, using existing rates.

    ``legs > 1`` means that a relay is cheaper than ``direct_rate`` or that no direct rate exists.
    """
    edges = get_lowest_existing_rates(lane_rates).filter(col("origin") != col("dest"))
    shortest_paths = find_shortest_paths(edges.withColumnRenamed("rate", "cost"))
    return shortest_paths.join(edges, LANE_KEYS, "left").select(
        *LANE_KEYS,
        col("rate").alias("direct_rate"),
        col("cost").alias("best_rate"),
        "legs",
    )
