"""A mid-month forecast of each region's volume and tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, greatest, trunc, when

from laneledger.functions.numbers import safe_divide, sum_or_zero
from laneledger.functions.tiers import highest_tier_for_count
from laneledger.operators.volumes import compute_region_volumes, with_threshold_rows
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import PricingTerms
from laneledger.workspace import materialize

# Historical parcel count at which regional and global growth factors are weighted equally.
_SHRINKAGE_PRIOR_PARCELS = 1_000


def forecast_month_end_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's final count and tier from the first half of the latest month."""
    return forecast_volumes(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def forecast_volumes(
    parcels: DataFrame, terms: PricingTerms, observed_days: int = 15
) -> DataFrame:
    """Scale the count received in the first ``observed_days`` by the historical growth factor.

    Each region has its own growth factor, shrunk towards the global factor when its history is
    sparse. ``actual_count`` is included for comparison only and is not used in the forecast.
    """
    month = col("billing_month")
    is_before_cutoff = col("received_at").cast("date") < date_add(
        trunc(month, "month"), observed_days
    )
    count_exprs = {
        "seen": count(when(is_before_cutoff, col("tracking_id"))),
        "final": count("tracking_id"),
    }
    is_latest = col("is_latest")
    observed_count = col("seen")
    final_count = col("final")
    region_counts = materialize(
        compute_region_volumes(
            parcels, terms.region_map, ["billing_month"], count_exprs
        )
        .withColumn("is_latest", month == parcels.select(F.max(month)).scalar())
        .groupBy("volume_region")
        .agg(
            F.sum(when(is_latest, observed_count)).alias("seen_count"),
            F.sum(when(is_latest, final_count)).alias("actual_count"),
            sum_or_zero(when(~is_latest, observed_count)).alias("past_seen"),
            sum_or_zero(when(~is_latest, final_count)).alias("past_final"),
        )
    )
    global_growth = region_counts.select(
        safe_divide(F.sum("past_final"), F.sum("past_seen"))
    ).scalar()
    region_growth = safe_divide(
        col("past_final") + _SHRINKAGE_PRIOR_PARCELS * global_growth,
        col("past_seen") + _SHRINKAGE_PRIOR_PARCELS,
    )
    forecast = greatest(
        F.round(col("seen_count") * region_growth).cast("bigint"), "seen_count"
    )
    return (
        with_threshold_rows(
            region_counts.dropna(subset="actual_count"), terms.volume_tiers
        )
        .withColumn("forecast_count", forecast)
        .withColumn("forecast_tier", highest_tier_for_count(col("forecast_count")))
        .select(
            "volume_region",
            "seen_count",
            "actual_count",
            "forecast_count",
            "forecast_tier",
        )
    )
