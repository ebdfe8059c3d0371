"""Track each region's month-to-date volume and tier, and alert when it reaches a threshold.

The state is one counter per month and destination. There is no watermark, because a row counts
toward its billing month no matter how late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from laneledger.operators.volumes import (
    get_positive_thresholds,
    compute_region_volumes,
    with_highest_tier,
)
from laneledger.sinks.versioned import PendingVersion, VersionedStore
from laneledger.sources.tables import read_terms, stream_table
from laneledger.streaming.runner import await_queries, start_versioned_stream
from laneledger.terms import PricingTerms
from laneledger.workspace import resolve_output_path

_REPORT_SCHEMA = (
    "billing_month date, volume_region string, parcel_count bigint, tier int"
)
_ALERT_SCHEMA = "billing_month date, volume_region string, tier int, threshold bigint, count_at_alert bigint"


def stream_region_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored tier report with new shipments and return it."""
    folder = resolve_output_path(spark, output_dir, "running_tiers")
    shipments = stream_table(spark, data_dir, "shipments")
    await_queries(start_tier_report(shipments, read_terms(spark, data_dir), folder))
    return VersionedStore(spark, folder).snapshot("tier_report", _REPORT_SCHEMA)


def start_tier_report(
    shipments: DataFrame, terms: PricingTerms, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Write a full ``tier_report`` snapshot after each micro-batch."""

    def write_report(batch_df: DataFrame, version: PendingVersion) -> None:
        volumes = _update_region_volumes(batch_df, terms, version)
        version.write("tier_report", with_highest_tier(volumes, terms.volume_tiers))

    dest_counts = _count_by_month_and_dest(shipments)
    return start_versioned_stream(
        dest_counts, folder, write_report, output_mode="complete", interval=interval
    )


def stream_tier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each newly reached tier threshold and return all stored alerts."""
    folder = resolve_output_path(spark, output_dir, "tier_alerts")
    shipments = stream_table(spark, data_dir, "shipments")
    await_queries(start_tier_alerts(shipments, read_terms(spark, data_dir), folder))
    return VersionedStore(spark, folder).log("alerts", _ALERT_SCHEMA).drop("version")


def start_tier_alerts(
    shipments: DataFrame, terms: PricingTerms, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append to ``alerts`` once per month, region and tier when its lowest threshold is reached."""
    thresholds = (
        get_positive_thresholds(terms.volume_tiers)
        .groupBy("volume_region", "tier")
        .agg(F.min("threshold").alias("threshold"))
    )

    def append_alerts(batch_df: DataFrame, version: PendingVersion) -> None:
        existing_alerts = version.store.log("alerts", _ALERT_SCHEMA)
        new_alerts = (
            _update_region_volumes(batch_df, terms, version)
            .join(thresholds, "volume_region")
            .filter(col("parcel_count") >= col("threshold"))
            .join(
                existing_alerts, ["billing_month", "volume_region", "tier"], "left_anti"
            )
        )
        version.write(
            "alerts", new_alerts.withColumnRenamed("parcel_count", "count_at_alert")
        )

    dest_counts = _count_by_month_and_dest(shipments)
    return start_versioned_stream(
        dest_counts, folder, append_alerts, output_mode="complete", interval=interval
    )


def _count_by_month_and_dest(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy("billing_month", "dest").agg(
        count("tracking_id").alias("counted")
    )


def _update_region_volumes(
    dest_counts: DataFrame, terms: PricingTerms, version: PendingVersion
) -> DataFrame:
    stored_counts = version.write("destination_counts", dest_counts)
    aggregations = {"parcel_count": F.sum("counted")}
    return compute_region_volumes(
        stored_counts, terms.region_map, ["billing_month"], aggregations
    )
