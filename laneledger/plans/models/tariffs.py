"""Estimate lane rates and infer the list tariff from the originally billed fees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    lit,
    ln,
    mode,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from laneledger.functions.numbers import safe_divide
from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.lanes import get_lowest_existing_rates, with_lane_parcel_count
from laneledger.sources.tables import read_shipments, read_table
from laneledger.workspace import materialize

# Log rates are fixed-point integers so that a lane's value can be subtracted from a sum exactly.
_LOG_SCALE_FACTOR = 1_000_000


def estimate_missing_lane_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the existing rate for every lane between known cities and add its parcel count."""
    estimates = estimate_rates(read_table(spark, data_dir, "lane_rates"))
    return with_lane_parcel_count(estimates, read_shipments(spark, data_dir))


def estimate_rates(lane_rates: DataFrame) -> DataFrame:
    """Compute a leave-one-out rate estimate per lane, so that known rates can be validated too.

    The estimate is the origin's geometric mean rate to the rest of the destination's region,
    times the premium that other origins charge for this destination. If the origin serves no
    other city in the region, it falls back to the product of the origin and destination
    geometric means divided by the global one.
    """
    log_rate = F.round(ln("rate") * _LOG_SCALE_FACTOR).cast("bigint")
    known_rates = materialize(
        get_lowest_existing_rates(lane_rates).withColumn("log_rate", log_rate)
    )
    totals = known_rates.select(array(F.sum("log_rate"), F.count("*"))).scalar()
    global_mean = _leave_one_out_mean_from_totals("log_rate", totals[0], totals[1])
    origin_mean, dest_mean = (
        coalesce(_leave_one_out_mean("log_rate", [key]), global_mean)
        for key in LANE_KEYS
    )
    premium = coalesce(_leave_one_out_mean("premium", ["dest"]), lit(0))
    log_estimate = coalesce(
        col("to_region") + premium, origin_mean + dest_mean - global_mean, lit(0)
    )
    return (
        _build_all_lanes(known_rates, lane_rates)
        .join(known_rates, LANE_KEYS, "left")
        .withColumn("to_region", _leave_one_out_mean("log_rate", ["origin", "region"]))
        .withColumn("premium", (col("log_rate") - col("to_region")).cast("bigint"))
        .select(
            *LANE_KEYS,
            col("rate").alias("known_rate"),
            exp(log_estimate / _LOG_SCALE_FACTOR).alias("estimated_rate"),
        )
    )


def _build_all_lanes(known_rates: DataFrame, lane_rates: DataFrame) -> DataFrame:
    """Cross join all known origins with all known destinations."""
    modal_region = coalesce(mode("pricing_region", deterministic=True), lit(""))
    known_dest_rates = lane_rates.join(known_rates, "dest", "left_semi")
    destinations = known_dest_rates.groupBy("dest").agg(modal_region.alias("region"))
    origins = known_rates.select("origin").distinct()
    return origins.crossJoin(broadcast_if_small(destinations, [lane_rates]))


def _leave_one_out_mean(col_name: str, partition_cols: Sequence[str]) -> Column:
    window = Window.partitionBy(*partition_cols)
    return _leave_one_out_mean_from_totals(
        col_name, F.sum(col_name).over(window), F.count(col_name).over(window)
    )


def _leave_one_out_mean_from_totals(
    col_name: str, total: Column, count: Column
) -> Column:
    value = col(col_name)
    return safe_divide(
        total - coalesce(value, lit(0)), count - value.isNotNull().cast("int")
    )


def fit_billed_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the list tariff for each zone pair as a fixed fee plus a fee per unit of weight."""
    return fit_fee_regressions(read_shipments(spark, data_dir))


def fit_fee_regressions(parcels: DataFrame, min_rows: int = 10) -> DataFrame:
    """Regress delivery fee on weight by least squares for each zone pair with enough data."""
    zone_keys = ["from_zone", "to_zone"]
    fee = col("delivery_fee")
    weight = col("weight")
    can_fit = (F.count("*") >= min_rows) & (F.min(weight) < F.max(weight))
    return (
        parcels.filter(weight > 0)
        .dropna(subset=[*zone_keys, "delivery_fee"])
        .groupBy(*zone_keys)
        .agg(
            F.count("*").alias("row_count"),
            when(can_fit, regr_intercept(fee, weight)).alias("fixed_fee"),
            when(can_fit, regr_slope(fee, weight)).alias("fee_per_unit"),
            when(can_fit & (F.min(fee) < F.max(fee)), regr_r2(fee, weight)).alias(
                "r_squared"
            ),
        )
    )
