"""Measure how cleaning the extract before a billing run would affect the charges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from laneledger.functions.charges import billed_amount, is_charged
from laneledger.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    subtract_amounts,
    sum_or_zero,
)
from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.latest import latest_statements
from laneledger.operators.loads import aggregate_lane_loads, price_lanes, price_loads
from laneledger.operators.reshaping import stack
from laneledger.plans.quality.places import place_suggestions
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import PricingTerms
from laneledger.workspace import materialize


def mended_places_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of correcting misspelled place names on each region's charges."""
    return compare_with_corrected_places(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def compare_with_corrected_places(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Price the batch before and after applying all suggested place name corrections.

    Corrected parcels match a lane. They also count toward a region's volume, which can qualify
    it for a cheaper tier, so ``change`` may be negative.
    """
    tracked_count = count("tracking_id").alias("counted")
    loads = materialize(
        aggregate_lane_loads(parcels, terms.policy, aggregates=[tracked_count])
    )
    suggestions = materialize(place_suggestions(loads, terms.lane_rates))
    corrected = loads
    for lane_col in LANE_KEYS:
        corrections = suggestions.filter(col("side") == lane_col).withColumnRenamed(
            "place_name", lane_col
        )
        corrected = (
            corrected.join(corrections.select(lane_col, "suggestion"), lane_col, "left")
            .withColumn(lane_col, coalesce("suggestion", lane_col))
            .drop("suggestion")
        )
    return _compare_totals(
        price_loads(loads, terms), price_loads(corrected, terms), ["pricing_region"]
    )


def repeated_statements_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of deduplicating parcels on the charges per month and region."""
    return compare_with_deduplicated(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def compare_with_deduplicated(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Price each month before and after deduplicating to the latest statement per tracking id.

    A deduplicated parcel is billed in that statement's month. Rows with a null id are all kept.
    """
    pricing_cols = ["billing_month", "status", "weight", *LANE_KEYS]
    untracked = parcels.filter(col("tracking_id").isNull()).select(*pricing_cols)
    deduplicated = materialize(
        stack([latest_statements(parcels, pricing_cols), untracked])
    )
    before, after = (
        price_lanes(df, terms, monthly=True) for df in (parcels, deduplicated)
    )
    return _compare_totals(before, after, ["billing_month", "pricing_region"])


def _compare_totals(
    before: DataFrame, after: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    charged = (
        priced.filter(is_charged()).select(
            *group_cols,
            col("weighed_rows").alias(f"rows_{suffix}"),
            billed_amount().alias(f"amount_{suffix}"),
        )
        for suffix, priced in (("before", before), ("after", after))
    )
    return (
        stack(charged)
        .groupBy(*group_cols)
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("rows_before", "rows_after")),
            *(
                sum_or_zero(name, AMOUNT_TOTAL_TYPE).alias(name)
                for name in ("amount_before", "amount_after")
            ),
        )
        .withColumn(
            "change", subtract_amounts(col("amount_after"), col("amount_before"))
        )
    )
