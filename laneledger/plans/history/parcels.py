"""Maintain the latest billing statement for each parcel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from laneledger.functions.text import parse_time
from laneledger.operators.latest import get_max_row_per_key, latest_statements
from laneledger.operators.months import (
    list_billing_months,
    filter_by_months,
    compute_month_fingerprints,
)
from laneledger.sinks.versioned import VersionedStore
from laneledger.sources.csv_lines import CsvLines
from laneledger.sources.extract import (
    accepted_records,
    align_records,
    get_invalid_records,
)
from laneledger.sources.tables import (
    read_billing_files,
    read_shipments,
    read_table_or_empty,
)
from laneledger.workspace import materialize, resolve_output_path

# Statement columns in sort-key order; the latest statement sorts last.
_STATEMENT_COLUMNS = [
    "calculated_at",
    "row_id",
    "billing_month",
    "status",
    "weight",
    "total_fee",
]
_STATEMENTS_SCHEMA = (
    "tracking_id string, row_id bigint, billing_month date, status string, weight decimal(18,6),"
    " total_fee decimal(18,2), calculated_at timestamp_ntz, statements bigint"
)
_MERGED_MONTHS_SCHEMA = "billing_month date, fingerprint bigint"

_HISTORY_VALUE_COLUMNS = ["status", "weight", "calculated_at"]
_HISTORY_SCHEMA = "tracking_id string, status string, weight decimal(18,6), calculated_at timestamp_ntz"


def upsert_recalculated_parcels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert shipments month by month into a table of each parcel's latest statement.

    Months that are unchanged since their last merge are skipped.
    """
    shipments = read_shipments(spark, data_dir)
    store = VersionedStore(
        spark, resolve_output_path(spark, output_dir, "latest_statements")
    )
    merged_fingerprints = store.latest_months("merged", _MERGED_MONTHS_SCHEMA)
    for month in list_billing_months(
        _compute_statement_fingerprints(shipments).subtract(merged_fingerprints)
    ):
        upsert_month(store, shipments, month)
    return read_current_statements(store)


def upsert_month(store: VersionedStore, shipments: DataFrame, month: date) -> None:
    """Upsert one month's parcels and quarantine rows without a tracking ID.

    Only this month's latest statements are written, replacing its previous ones. Deduplication
    across months happens at read time (merge-on-read), so write cost does not grow with history.
    """
    month_shipments = filter_by_months(shipments, [month]).select(
        "source_file", "tracking_id", *_STATEMENT_COLUMNS
    )
    statement_count = count("*").alias("statements")
    tables = {
        "statements": latest_statements(
            month_shipments, _STATEMENT_COLUMNS[2:], [statement_count]
        ),
        "untracked": _get_untracked_rows(month_shipments),
        "merged": _compute_statement_fingerprints(month_shipments),
    }
    with store.step() as step:
        for name, df in tables.items():
            step.write(name, df, partition_by=["billing_month"])


def read_current_statements(store: VersionedStore) -> DataFrame:
    """Return each parcel's latest statement and its total number of ``statements``."""
    monthly_statements = store.latest_months("statements", _STATEMENTS_SCHEMA)
    total_count = F.sum("statements").alias("statements")
    return latest_statements(
        monthly_statements, _STATEMENT_COLUMNS[2:], [total_count]
    ).select(*monthly_statements.columns)


def _compute_statement_fingerprints(shipments: DataFrame) -> DataFrame:
    return compute_month_fingerprints(shipments, ["tracking_id", *_STATEMENT_COLUMNS])


def merge_billing_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a month's raw files into the parcel history, seeding it from shipments on the first run."""
    history = VersionedStore(
        spark, resolve_output_path(spark, output_dir, "parcel_history")
    )
    if history.next_version() == 0:
        init_history(history, read_table_or_empty(spark, data_dir, "shipments"))
    return merge_raw_files(history, read_billing_files(spark, data_dir))


def init_history(history: VersionedStore, shipments: DataFrame) -> None:
    """Seed the parcel history with the latest statement for each parcel in ``shipments``."""
    with history.step() as step:
        step.write(
            "parcels", latest_statements(shipments, ["status", "weight"]).drop("row_id")
        )


def merge_raw_files(history: VersionedStore, lines: CsvLines) -> DataFrame:
    """Upsert raw records into the history and return it with each parcel's ``outcome``.

    A record replaces the stored one only if its ``calculated_at`` is strictly later; otherwise it
    is ``stale``. Malformed records and records without a tracking ID are quarantined.
    """
    required_columns = [
        "file_name",
        "line_no",
        "tracking_id",
        *_HISTORY_VALUE_COLUMNS,
        "verdict",
        "line_text",
    ]
    aligned = materialize(align_records(lines).select(*required_columns))
    records = accepted_records(aligned)
    parsed = records.filter(col("tracking_id").isNotNull()).withColumn(
        "calculated_at", parse_time(col("calculated_at"))
    )
    incoming = get_max_row_per_key(
        parsed, ["tracking_id"], ["calculated_at", "weight", "status"]
    )
    with history.step() as step:
        step.write("untracked", _get_untracked_rows(records))
        step.write("quarantined_records", get_invalid_records(aligned))
        stored = history.snapshot("parcels", _HISTORY_SCHEMA)
        return step.write("parcels", _upsert_records(stored, incoming))


def _upsert_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    values = struct(*_HISTORY_VALUE_COLUMNS)
    joined = stored.select("tracking_id", values.alias("old")).join(
        incoming.select("tracking_id", values.alias("new")), "tracking_id", "full"
    )
    old_time = col("old.calculated_at")
    new_time = col("new.calculated_at")
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "untouched")
        .when(
            (new_time > old_time) | (old_time.isNull() & new_time.isNotNull()),
            "updated",
        )
        .otherwise("stale")
    )
    is_upserted = col("outcome").isin("inserted", "updated")
    merged_values = when(is_upserted, col("new")).otherwise(col("old"))
    return (
        joined.withColumn("outcome", outcome)
        .withColumn("kept", merged_values)
        .select("tracking_id", "outcome", "kept.*")
    )


def _get_untracked_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("tracking_id").isNull())
