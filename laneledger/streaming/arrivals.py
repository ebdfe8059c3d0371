"""Streaming deduplication and daily volume aggregation of the shipment extract."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from laneledger.functions.numbers import WEIGHT_TYPE, WEIGHT_TOTAL_TYPE, sum_or_zero
from laneledger.session import default_settings
from laneledger.sinks.versioned import PendingVersion, VersionedStore
from laneledger.sources.tables import stream_table
from laneledger.streaming.runner import (
    await_queries,
    start_append_stream,
    start_versioned_stream,
)
from laneledger.workspace import resolve_output_path

# Rows that match on these columns and have a non-null tracking ID are duplicates.
_DEDUP_KEYS = ["tracking_id", "calculated_at", "status", "weight"]
_STATEMENT_SCHEMA = (
    "tracking_id string, calculated_at timestamp_ntz, status string,"
    f" weight {WEIGHT_TYPE}, row_id bigint"
)
_DAILY_SCHEMA = (
    "created_on date, dest string, parcel_rows bigint,"
    f" total_weight {WEIGHT_TOTAL_TYPE}, late_rows bigint"
)

# State grows with the parcel count, so use RocksDB to keep it on executor disk, not in memory.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_dedup_parcels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append previously unseen shipment records and return the full deduplicated table."""
    folder = resolve_output_path(spark, output_dir, "distinct_statements")
    await_queries(
        start_deduplication(stream_table(spark, data_dir, "shipments"), folder)
    )
    return (
        VersionedStore(spark, folder)
        .log("statements", _STATEMENT_SCHEMA)
        .drop("version")
    )


def start_deduplication(
    shipments: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated rows to ``statements``. Rows with a null tracking ID are all kept.

    Duplicates can arrive months later, so state never expires. Unlike ``dropDuplicates``, an
    aggregation combines heavily duplicated keys map-side, before the shuffle. A record is new
    when its first-seen and last-seen micro-batches are the same.
    """
    fallback_key = when(col("tracking_id").isNull(), col("row_id")).alias(
        "untracked_row"
    )
    deduplicated = (
        shipments.withColumn("batch_time", current_timestamp())
        .groupBy(*_DEDUP_KEYS, fallback_key)
        .agg(
            F.min("row_id").alias("row_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def append_new_records(batch_df: DataFrame, version: PendingVersion) -> None:
        version.write(
            "statements", batch_df.filter("is_new").select(*_DEDUP_KEYS, "row_id")
        )

    with default_settings(shipments.sparkSession, _ROCKSDB_STATE_CONF):
        return start_versioned_stream(
            deduplicated,
            folder,
            append_new_records,
            output_mode="update",
            interval=interval,
        )


def stream_daily_destination_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the counts by destination and creation date."""
    folder = resolve_output_path(spark, output_dir, "daily_volume")
    await_queries(
        *start_daily_volume(stream_table(spark, data_dir, "shipments"), folder)
    )
    return VersionedStore(spark, f"{folder}/counts").snapshot("days", _DAILY_SCHEMA)


def start_daily_volume(
    shipments: DataFrame,
    folder: str,
    lateness_threshold: timedelta = timedelta(days=30),
    interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start one query that maintains ``counts`` and one that appends late rows to ``late``.

    Lateness is based on each row's own timestamps rather than a watermark, so it is independent
    of arrival order, and late rows are counted separately instead of being dropped.
    """
    dated_shipments = shipments.filter(col("created_at").isNotNull())
    is_late = col("received_at") > col("created_at") + lit(lateness_threshold)
    daily_volume = dated_shipments.groupBy(
        col("created_at").cast("date").alias("created_on"), "dest"
    ).agg(
        count_if(~is_late).alias("parcel_rows"),
        sum_or_zero(when(~is_late, col("weight")), WEIGHT_TOTAL_TYPE).alias(
            "total_weight"
        ),
        count_if(is_late).alias("late_rows"),
    )

    def write_counts(batch_df: DataFrame, version: PendingVersion) -> None:
        version.write("days", batch_df)

    return (
        start_versioned_stream(
            daily_volume,
            f"{folder}/counts",
            write_counts,
            output_mode="complete",
            interval=interval,
        ),
        start_append_stream(
            dated_shipments.filter(is_late), f"{folder}/late", interval=interval
        ),
    )
