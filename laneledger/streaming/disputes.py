"""Detect parcels that finance and operations assign to different weight bands.

Either side can arrive arbitrarily late, so a watermark would drop matches, and a stream-stream
join without one would accumulate unbounded state. Instead, both sides are stored in tables
partitioned by period. Each micro-batch reads only the partitions it can match, and shuffles only
the stored rows whose tracking IDs appear in the batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, floor, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from laneledger.functions.weights import weight_band
from laneledger.operators.joins import skew_join
from laneledger.operators.reshaping import stack
from laneledger.sinks.versioned import PendingVersion, VersionedStore
from laneledger.sources.query_results import extract_response_records
from laneledger.sources.tables import stream_table
from laneledger.streaming.runner import await_queries, start_versioned_stream
from laneledger.terms import STANDARD_POLICY, BillingPolicy
from laneledger.workspace import materialize, resolve_output_path

# Maximum time difference between matching records. Also the length of a partition period.
MATCH_WINDOW = timedelta(days=14)

_DISPUTE_SCHEMA = (
    "row_id bigint, result_id bigint, item_no int, tracking_id string,"
    " finance_weight decimal(18,6), ops_weight decimal(18,6), band_gap bigint"
)


def stream_weight_disputes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the available shipments against operations records and return all disputes."""
    output_path = resolve_output_path(spark, output_dir, "weight_disputes")
    shipments = stream_table(spark, data_dir, "shipments")
    await_queries(
        start_disputes(
            shipments, stream_table(spark, data_dir, "query_results"), output_path
        )
    )
    return (
        VersionedStore(spark, output_path)
        .log("disputes", _DISPUTE_SCHEMA)
        .drop("version")
    )


def start_disputes(
    shipments: DataFrame,
    query_results: DataFrame,
    output_path: str,
    policy: BillingPolicy = STANDARD_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each disputed pair to ``disputes`` once both sides arrive."""
    finance = shipments.select("row_id", "tracking_id", "weight", "received_at")

    def process_batch(batch: DataFrame, pending: PendingVersion) -> None:
        is_finance = col("row_id").isNotNull()
        billed = _prepare_weight_records(
            batch.filter(is_finance), "received_at", ["row_id"], policy
        )
        records = extract_response_records(batch.filter(~is_finance))
        ops = _prepare_weight_records(
            records, "retrieved_at", ["result_id", "item_no"], policy
        )
        new_billed = pending.write("finance", billed, partition_by=["period"])
        new_ops = pending.write("operations", ops, partition_by=["period"])
        pending.write(
            "disputes", _find_new_disputes(new_billed, new_ops, pending.store)
        )

    return start_versioned_stream(
        stack([finance, query_results]), output_path, process_batch, interval=interval
    )


def _prepare_weight_records(
    rows: DataFrame, time_col: str, key: list[str], policy: BillingPolicy
) -> DataFrame:
    epoch_day = unix_date(col(time_col).cast("date"))
    return rows.dropna(subset=["tracking_id", "weight"]).select(
        *key,
        "tracking_id",
        time_col,
        "weight",
        weight_band(col("weight"), policy).alias("band"),
        floor(epoch_day / MATCH_WINDOW.days).alias("period"),
    )


def _find_new_disputes(
    new_billed: DataFrame, new_ops: DataFrame, store: VersionedStore
) -> DataFrame:
    """Return disputes with at least one new side. Redelivered operations records are not new."""
    batch_keys = stack(
        side.select("tracking_id", "period") for side in (new_billed, new_ops)
    )
    batch_keys = materialize(batch_keys.distinct())
    period_filter = _in_same_or_adjacent_period(batch_keys.select("period"))
    tracking_ids = batch_keys.select("tracking_id")

    def read_history(table: str, new_rows: DataFrame, spread_by: str) -> DataFrame:
        rows = store.log(table, new_rows.schema).filter(period_filter)
        return skew_join(
            rows, tracking_ids, ["tracking_id"], "left_semi", spread_by, [batch_keys]
        )

    old_billed = read_history("finance", new_billed, "row_id")
    old_ops = read_history("operations", new_ops, "result_id")
    is_new = col("version").isNull()
    records = (
        stack([old_ops, new_ops])
        .groupBy(*new_ops.columns)
        .agg(bool_and(is_new).alias("is_new_record"))
        .withColumnsRenamed({"weight": "ops_weight", "band": "ops_band"})
    )
    join_inputs = [(new_billed, records), (old_billed, records.filter("is_new_record"))]
    band_mismatches = materialize(stack(_contested(*sides) for sides in join_inputs))
    return (
        skew_join(
            band_mismatches, records, ["tracking_id", "ops_band"], "inner", "row_id"
        )
        .filter(is_new | col("is_new_record"))
        .filter(F.abs(col("retrieved_at") - col("received_at")) <= lit(MATCH_WINDOW))
        .select(
            "row_id",
            "result_id",
            "item_no",
            "tracking_id",
            col("weight").alias("finance_weight"),
            "ops_weight",
            (col("ops_band") - col("band")).alias("band_gap"),
        )
    )


def _in_same_or_adjacent_period(periods: DataFrame) -> Column:
    batch_periods = [period for (period,) in periods.distinct().collect()]
    return col("period").isin(
        *{period + offset for period in batch_periods for offset in (-1, 0, 1)}
    )


def _contested(billed: DataFrame, records: DataFrame) -> DataFrame:
    """Pair each billed row with every mismatched operations band for its tracking ID.

    Joining on distinct bands first avoids generating record pairs whose bands agree.
    """
    ops_bands = records.select("tracking_id", "ops_band").distinct()
    joined = skew_join(billed, ops_bands, ["tracking_id"], "inner", spread_by="row_id")
    return joined.filter(col("ops_band") != col("band"))
