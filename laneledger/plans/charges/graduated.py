"""Graduated pricing, where a tier's rate applies only to parcels from its threshold onward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from laneledger.functions.charges import calculate_charge, is_charged
from laneledger.functions.numbers import BASE_TOTAL_TYPE, integer_divide, sum_or_zero
from laneledger.functions.tiers import (
    THRESHOLD_COLUMNS,
    rate_for_tier,
    threshold_array,
    tier_for_count,
)
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.numbering import get_rows_at_positions
from laneledger.operators.pricing import price_parcels
from laneledger.operators.volumes import (
    get_counted_parcels,
    earned_tiers,
    get_positive_thresholds,
)
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import PricingTerms

# Number of blocks to split the row id range into. Only a few of them need to be sorted.
_ROW_ID_BLOCKS = 1024


def graduated_tier_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual base charges with those under graduated pricing."""
    return compare_with_graduated(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def compare_with_graduated(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Sum actual and graduated charges by region and by the tier reached as of each parcel."""
    rate = col("graduated_rate")
    return (
        price_parcels(
            parcels, terms, tiers=_compute_tiers_with_crossings(parcels, terms)
        )
        .filter(is_charged())
        .withColumn(
            "graduated_tier",
            tier_for_count(_last_threshold_reached(), threshold_array()),
        )
        .withColumn("graduated_rate", rate_for_tier(col("graduated_tier")))
        .groupBy("pricing_region", "graduated_tier")
        .agg(
            count("*").alias("row_count"),
            count_if(rate.isNull()).alias("bad_rate_rows"),
            sum_or_zero(
                when(rate.isNotNull(), col("base_charge")), BASE_TOTAL_TYPE
            ).alias("base_total"),
            sum_or_zero(
                calculate_charge(col("billed_weight"), rate), BASE_TOTAL_TYPE
            ).alias("graduated_total"),
        )
    )


def _compute_tiers_with_crossings(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Build the tier report with ``tier_<k>_at``, the row id that reached each threshold."""
    min_row_id, max_row_id = (
        parcels.agg(F.min("row_id"), F.max("row_id")).fillna(0).first()
    )
    block_width = (max_row_id - min_row_id) // _ROW_ID_BLOCKS + 1
    thresholds = get_positive_thresholds(terms.volume_tiers).drop("tier").distinct()
    crossings = (
        get_rows_at_positions(
            get_counted_parcels(parcels, terms.region_map).select(
                "volume_region", "row_id"
            ),
            wanted=thresholds.withColumnRenamed("threshold", "position"),
            group=["volume_region"],
            order=["row_id"],
            block=integer_divide(col("row_id"), block_width),
        )
        .groupBy("volume_region")
        .agg(
            map_from_entries(collect_list(struct("position", "row_id"))).alias(
                "reached"
            )
        )
    )
    crossing_cols = {
        f"{name}_at": try_element_at("reached", name) for name in THRESHOLD_COLUMNS
    }
    tiers = earned_tiers(parcels, terms).join(crossings, "volume_region", "left")
    return broadcast_if_small(
        tiers.withColumns(crossing_cols).drop("reached"),
        bounded_by=[terms.region_map, terms.volume_tiers],
    )


def _last_threshold_reached() -> Column:
    """Return the highest threshold reached, which yields the same tier as the running count."""
    reached_thresholds = (
        when(col("row_id") >= col(f"{name}_at"), col(name))
        for name in THRESHOLD_COLUMNS
    )
    return greatest(lit(0), *reached_thresholds)
