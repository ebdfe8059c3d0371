"""Revenue breakdowns by region, lane and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lag,
    row_number,
    struct,
    when,
)

from laneledger.functions.charges import (
    billed_amount,
    is_charged,
    is_rejected,
    is_return,
    is_surcharged,
    surcharge,
)
from laneledger.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    BASE_TOTAL_TYPE,
    WEIGHT_TOTAL_TYPE,
    safe_divide,
    sum_or_zero,
)
from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.loads import price_lanes
from laneledger.operators.months import with_previous_month
from laneledger.operators.pricing import price_parcels
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import WITHIN_AREA, PricingTerms

_ROLLUP_LEVELS = ["pricing_region", "province", "dest"]


def charge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charges by region, province and city, with subtotals and a grand total."""
    return roll_up_revenue(
        price_parcels(read_shipments(spark, data_dir), read_terms(spark, data_dir))
    )


def roll_up_revenue(priced: DataFrame) -> DataFrame:
    """Roll up charged rows. ``depth`` (0 to 3) distinguishes a subtotal from a null province."""
    per_shipper = (
        priced.filter(is_charged())
        .groupBy(*_ROLLUP_LEVELS, "shipper_id")
        .agg(
            count("*").alias("rows"),
            F.sum("billed_weight").alias("weight"),
            F.sum(billed_amount()).alias("amount"),
        )
    )
    depths = range(len(_ROLLUP_LEVELS) + 1)
    per_city = (
        per_shipper.withColumn("new_from_depth", _shipper_first_seen_depth())
        .groupBy(*_ROLLUP_LEVELS)
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", "weight", "amount")),
            array(*(count_if(col("new_from_depth") <= d) for d in depths)).alias("new"),
        )
    )
    depth = len(_ROLLUP_LEVELS) - bit_count(grouping_id())
    totals = per_city.rollup(*_ROLLUP_LEVELS).agg(
        depth.alias("depth"),
        sum_or_zero("rows").alias("row_count"),
        get(array(*(sum_or_zero(col("new")[d]) for d in depths)), depth).alias(
            "shippers"
        ),
        sum_or_zero("weight", WEIGHT_TOTAL_TYPE).alias("weight_total"),
        sum_or_zero("amount", AMOUNT_TOTAL_TYPE).alias("amount_total"),
    )
    return totals.select(
        "depth",
        *_ROLLUP_LEVELS,
        "row_count",
        "shippers",
        "weight_total",
        "amount_total",
    )


def _shipper_first_seen_depth() -> Column:
    """Return the smallest rollup depth at which a row is the shipper's first in its group.

    Each shipper is counted once per group, so distinct counts at every depth reduce to sums.
    """
    shipper_window = Window.partitionBy("shipper_id").orderBy(*_ROLLUP_LEVELS)
    depth = when(col("shipper_id").isNull(), None).when(
        row_number().over(shipper_window) == 1, 0
    )
    for level_depth, level in enumerate(_ROLLUP_LEVELS[:-1], start=1):
        depth = depth.when(
            ~lag(level).over(shipper_window).eqNullSafe(col(level)), level_depth
        )
    return depth.otherwise(len(_ROLLUP_LEVELS))


def top_lanes_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten lanes by revenue in each pricing region."""
    return get_top_lanes(read_shipments(spark, data_dir), read_terms(spark, data_dir))


def get_top_lanes(
    parcels: DataFrame, terms: PricingTerms, top_n: int = 10
) -> DataFrame:
    """Return each region's ``top_n`` lanes by revenue, with their share of the region's total."""
    # Only rated lanes have charges, so the lane rate table bounds the size of a window partition.
    region_window = Window.partitionBy("pricing_region")
    revenue = col("amount_total")
    return (
        price_lanes(parcels, terms)
        .filter(is_charged())
        .groupBy("pricing_region", *LANE_KEYS)
        .agg(
            sum_or_zero("weighed_rows").alias("row_count"),
            sum_or_zero(billed_amount(), AMOUNT_TOTAL_TYPE).alias("amount_total"),
        )
        .select(
            "pricing_region",
            row_number()
            .over(region_window.orderBy(revenue.desc(), *LANE_KEYS))
            .alias("lane_rank"),
            *LANE_KEYS,
            "row_count",
            "amount_total",
            safe_divide(revenue, F.sum(revenue).over(region_window)).alias(
                "region_share"
            ),
        )
        .filter(col("lane_rank") <= top_n)
    )


def return_surcharge_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lane's return share, surcharged returns and surcharge revenue."""
    return summarize_lane_returns(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def summarize_lane_returns(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Summarize priced lanes with returns. Returns with an invalid flag are exempt but counted separately."""
    parcel_count = col("parcel_rows")
    return_count = sum_or_zero(when(is_return(), parcel_count))
    surcharged_count = sum_or_zero(when(is_surcharged(), parcel_count))
    exempt_count = sum_or_zero(
        when(is_return() & (col("intra_flag") == WITHIN_AREA), parcel_count)
    )
    return (
        price_lanes(parcels, terms)
        .filter(~is_rejected())
        .groupBy(*LANE_KEYS)
        .agg(
            sum_or_zero(parcel_count).alias("row_count"),
            safe_divide(return_count, sum_or_zero(parcel_count)).alias("return_share"),
            surcharged_count.alias("surcharged_rows"),
            exempt_count.alias("exempt_rows"),
            (return_count - surcharged_count - exempt_count).alias("unflagged_rows"),
            sum_or_zero(surcharge(), AMOUNT_TOTAL_TYPE).alias("surcharge_total"),
        )
        .filter(col("return_share") > 0)
    )


def charge_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's month-over-month change in charges by volume, weight per parcel and rate."""
    return decompose_revenue_growth(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def decompose_revenue_growth(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Decompose base charge growth into three multiplicative factors per month and region."""
    measures = ["row_count", "weight_total", "base_total"]
    monthly_totals = (
        price_lanes(parcels, terms, monthly=True)
        .filter(is_charged())
        .groupBy("billing_month", "pricing_region")
        .agg(
            sum_or_zero("weighed_rows").alias("row_count"),
            sum_or_zero("billed_weight", WEIGHT_TOTAL_TYPE).alias("weight_total"),
            sum_or_zero("base_charge", BASE_TOTAL_TYPE).alias("base_total"),
        )
    )
    current = _revenue_components(struct(*measures))
    previous = _revenue_components(col("previous"))
    return with_previous_month(
        monthly_totals, parcels, "pricing_region", measures
    ).select(
        *monthly_totals.columns,
        *(
            safe_divide(current[name], previous[name]).alias(f"{name}_factor")
            for name in current
        ),
    )


def _revenue_components(totals: Column) -> dict[str, Column]:
    return {
        "volume": totals["row_count"],
        "weight": safe_divide(totals["weight_total"], totals["row_count"]),
        "rate": safe_divide(totals["base_total"], totals["weight_total"]),
    }
