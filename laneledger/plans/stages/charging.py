"""Pipeline stages from lane lookup to charge calculation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from laneledger.functions.charges import billed_amount, is_surcharged
from laneledger.functions.numbers import rate_value, strip_thousands_separators
from laneledger.functions.routing import LANE_KEYS, concat_lane_key
from laneledger.functions.tiers import rate_for_tier
from laneledger.functions.weights import in_weight_range
from laneledger.operators.batches import batch_billed_weight, max_weights_by_batch
from laneledger.operators.lanes import (
    LANE_TERM_COLUMNS,
    RATE_TEXT_COLUMNS,
    with_lane_rates,
)
from laneledger.operators.reshaping import stack
from laneledger.plans.billing.pricing import load_priced_shipments
from laneledger.sources.tables import read_shipments, read_table
from laneledger.terms import STANDARD_POLICY

_RETURN_INPUT_COLUMNS = ["row_id", "status", "intra_flag", "base_charge"]


def lane_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each shipment's origin and destination into the lane key used in exports."""
    key = concat_lane_key().alias("lane_key")
    return read_shipments(spark, data_dir).select("row_id", *LANE_KEYS, key)


def join_lane_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment to its lane's rates, pricing region and intra-area flag."""
    joined = with_lane_rates(
        read_shipments(spark, data_dir), read_table(spark, data_dir, "lane_rates")
    )
    return joined.select("row_id", *LANE_KEYS, *LANE_TERM_COLUMNS)


def join_tier_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment to the parcel count and tier of its lane's pricing region."""
    priced = load_priced_shipments(spark, data_dir)
    return priced.select(
        "row_id", "pricing_region", "parcel_count", "dest_island", "tier"
    )


def pick_tier_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw rate text for each shipment's lane and tier."""
    rate_text = rate_for_tier(col("tier"), RATE_TEXT_COLUMNS).alias("rate_text")
    return load_priced_shipments(spark, data_dir).select("row_id", "tier", rate_text)


def strip_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the thousands separators from each shipment's rate text."""
    raw_rates = pick_tier_rate(spark, data_dir)
    return raw_rates.withColumn(
        "rate_digits", strip_thousands_separators(col("rate_text"))
    )


def parse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each shipment's rate text as a number. Invalid values become null."""
    return pick_tier_rate(spark, data_dir).withColumn(
        "rate_used", rate_value(col("rate_text"))
    )


def max_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's maximum weight, which is the upper limit for rounding."""
    return max_weights_by_batch(read_shipments(spark, data_dir))


def filter_range(
    spark: SparkSession,
    data_dir: str,
    *,
    above: Decimal = Decimal("1.3"),
    up_to: Decimal = Decimal("2.3"),
) -> DataFrame:
    """Filter shipments by weight range. The default range covers the weights that round to 2."""
    weights = read_shipments(spark, data_dir).select("row_id", "weight")
    return weights.filter(in_weight_range(col("weight"), above, up_to))


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each weight with its band, subject to the batch's rounding limit."""
    weights = read_shipments(spark, data_dir).select("row_id", "weight")
    return weights.withColumn("weight", batch_billed_weight(weights, STANDARD_POLICY))


def base_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each billed weight by its rate."""
    priced = load_priced_shipments(spark, data_dir)
    return priced.select("row_id", "billed_weight", "rate_used", "base_charge")


def return_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the charge for returns that incur a surcharge."""
    return load_priced_shipments(spark, data_dir).select(
        *_RETURN_INPUT_COLUMNS, "return_charge"
    )


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the final billed amount for each priced row."""
    return return_charge(spark, data_dir).withColumn("amount", billed_amount())


def filter_surcharged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the returned shipments on out-of-area lanes."""
    return return_charge(spark, data_dir).filter(is_surcharged())


def filter_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the priced rows with no surcharge, including those with a null status or flag."""
    return (
        load_priced_shipments(spark, data_dir)
        .filter(~is_surcharged())
        .select(*_RETURN_INPUT_COLUMNS)
    )


def union_split_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the surcharged and non-surcharged branches to recover all priced rows."""
    return stack(
        [filter_surcharged_returns(spark, data_dir), filter_complement(spark, data_dir)]
    )
