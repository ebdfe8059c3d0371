"""Provisional and month-to-date charges for an open billing month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from laneledger.functions.charges import billed_amount, is_charged
from laneledger.functions.numbers import AMOUNT_TOTAL_TYPE, BASE_TOTAL_TYPE, sum_or_zero
from laneledger.functions.routing import LANE_KEYS
from laneledger.functions.weights import fully_rounded, weight_band
from laneledger.operators.batches import batch_max_weight
from laneledger.operators.lanes import with_lane_rates
from laneledger.operators.loads import pricing_status, price_loads
from laneledger.operators.pricing import with_charges, with_rate
from laneledger.sinks.tables import read_with_schema
from laneledger.sinks.versioned import PendingVersion, VersionedStore
from laneledger.sources.tables import read_terms, stream_table
from laneledger.streaming.runner import (
    await_queries,
    start_append_stream,
    start_versioned_stream,
)
from laneledger.terms import PricingTerms
from laneledger.workspace import resolve_output_path

_TOTALS_SCHEMA = (
    "billing_month date, pricing_region string, row_count bigint,"
    f" base_total {BASE_TOTAL_TYPE}, amount_total {AMOUNT_TOTAL_TYPE}"
)


def stream_provisional_charges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a provisional charge for each new shipment and return all stored charges."""
    folder = resolve_output_path(spark, output_dir, "provisional_charges")
    shipments = stream_table(spark, data_dir, "shipments")
    charges = provisional_charges(shipments, read_terms(spark, data_dir))
    await_queries(start_append_stream(charges, folder))
    return read_with_schema(spark, f"{folder}/rows", charges.schema)


def provisional_charges(shipments: DataFrame, terms: PricingTerms) -> DataFrame:
    """Price each parcel independently at the existing (tier 0) rate, rounding every weight."""
    rounded = shipments.withColumns(
        {"tier": lit(0), "billed_weight": fully_rounded(col("weight"), terms.policy)}
    )
    return with_charges(
        with_rate(with_lane_rates(rounded, terms.lane_rates)), terms.policy
    ).select(
        "row_id",
        "billed_weight",
        "rate_used",
        "base_charge",
        "return_charge",
        "reject_reason",
    )


def stream_month_to_date_charges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new shipments and return the updated month-to-date charges by region."""
    folder = resolve_output_path(spark, output_dir, "running_charges")
    shipments = stream_table(spark, data_dir, "shipments")
    await_queries(start_running_bill(shipments, read_terms(spark, data_dir), folder))
    return VersionedStore(spark, folder).snapshot("totals", _TOTALS_SCHEMA)


def start_running_bill(
    shipments: DataFrame, terms: PricingTerms, folder: str, interval: str | None = None
) -> StreamingQuery:
    """After each micro-batch, write ``totals`` equivalent to repricing all rows seen so far.

    A new row can change the tier or rounding of earlier rows. To avoid rereading parcels, the
    query prices its state: one aggregated load per month, lane, return status and weight band.
    """
    band = weight_band(col("weight"), terms.policy).alias("band")
    loads = shipments.groupBy("billing_month", *LANE_KEYS, pricing_status(), band).agg(
        count("tracking_id").alias("counted"),
        count("weight").alias("weighed_rows"),
        F.sum("weight").alias("total_weight"),
        F.max("weight").alias("weight"),
    )

    def write_totals(batch_df: DataFrame, version: PendingVersion) -> None:
        version.write(
            "totals", _compute_totals(version.write("loads", batch_df), terms)
        )

    return start_versioned_stream(
        loads, folder, write_totals, output_mode="complete", interval=interval
    )


def _compute_totals(loads: DataFrame, terms: PricingTerms) -> DataFrame:
    # Given the month's maximum weight, either all weights in a band are rounded or none are.
    band = col("band")
    is_rounded = lit(terms.policy.round_heaviest) | (
        band <= batch_max_weight(loads, monthly=True)
    )
    billed_weight = when(is_rounded, band * col("weighed_rows")).otherwise(
        col("total_weight")
    )
    return (
        price_loads(
            loads.withColumn("billed_weight", billed_weight), terms, monthly=True
        )
        .filter(is_charged())
        .groupBy("billing_month", "pricing_region")
        .agg(
            sum_or_zero("weighed_rows").alias("row_count"),
            sum_or_zero("base_charge", BASE_TOTAL_TYPE).alias("base_total"),
            sum_or_zero(billed_amount(), AMOUNT_TOTAL_TYPE).alias("amount_total"),
        )
    )
