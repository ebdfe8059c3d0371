"""Validation, duplicate detection and reconciliation for the finance extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    size,
    struct,
    when,
)

from laneledger.functions.charges import is_return, sum_of_fees
from laneledger.functions.numbers import FEE_TOTAL_TYPE
from laneledger.functions.text import is_blank, loose_key
from laneledger.operators.latest import get_max_row_per_key, latest_statements
from laneledger.operators.reshaping import true_condition_names
from laneledger.sinks.tables import write_table
from laneledger.sources.query_results import extract_response_records
from laneledger.sources.tables import read_shipments, read_table
from laneledger.terms import RETURNED
from laneledger.workspace import resolve_output_path

# Rows for the same parcel are exact duplicates if they match on these columns.
_BILLING_FACT_COLUMNS = (
    "status",
    "weight",
    "origin",
    "dest",
    "total_fee",
    "calculated_at",
)


def validate_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the extract into valid and invalid rows, and return one row per rule violation."""
    output_path = resolve_output_path(spark, output_dir, "validated_shipments")
    _, quarantined = quarantine_invalid_shipments(
        read_shipments(spark, data_dir), output_path
    )
    return quarantined.select(
        "row_id", explode("broken_rules").alias("rule_name"), "source_file"
    )


def quarantine_invalid_shipments(
    shipments: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``clean`` and invalid rows, with ``broken_rules``, to ``quarantine``."""
    validated = shipments.withColumn(
        "broken_rules", true_condition_names(get_shipment_rules())
    )
    is_valid = size("broken_rules") == 0
    return (
        write_table(
            validated.filter(is_valid).drop("broken_rules"), f"{output_path}/clean"
        ),
        write_table(validated.filter(~is_valid), f"{output_path}/quarantine"),
    )


def get_shipment_rules() -> dict[str, Column]:
    """Return a mapping from validation rule name to its violation condition."""
    status, weight = col("status"), col("weight")
    return {
        "missing_tracking_id": is_blank(col("tracking_id")),
        "missing_status": is_blank(status),
        "missing_place": is_blank(col("origin")) | is_blank(col("dest")),
        "missing_weight": weight.isNull(),
        "nonpositive_weight": weight <= 0,
        "return_lookalike": ~is_return() & (loose_key(status) == RETURNED.upper()),
        "delivered_before_created": col("delivery_date")
        < col("created_at").cast("date"),
        "total_mismatch": col("total_fee") != sum_of_fees(),
    }


def duplicate_tracking_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels billed more than once and the extra fees charged."""
    return find_duplicate_parcels(read_shipments(spark, data_dir))


def find_duplicate_parcels(shipments: DataFrame) -> DataFrame:
    """Summarise each duplicate tracking id, ignoring case and surrounding spaces.

    Rows are pre-aggregated by id and file before being compared across files. This needs only
    one scan and reduces even heavily skewed ids to one row per file.
    """
    billing_fields = struct(*_BILLING_FACT_COLUMNS)
    fee = coalesce("total_fee", lit(0))
    per_file = (
        shipments.filter(~is_blank(col("tracking_id")))
        .withColumn("parcel_key", loose_key(col("tracking_id")))
        .groupBy("parcel_key", "tracking_id", "source_file", "billing_month")
        .agg(
            count("*").alias("rows"),
            F.min("row_id").alias("row_id"),
            min_by(fee, "row_id").alias("first_fee"),
            F.sum(fee).alias("fees"),
            F.min(billing_fields).alias("least_facts"),
            F.max(billing_fields).alias("greatest_facts"),
        )
    )
    is_exact_duplicate = F.min("least_facts") == F.max("greatest_facts")
    per_parcel = per_file.groupBy("parcel_key").agg(
        F.sum("rows").alias("row_count"),
        _low_cardinality_count_distinct("tracking_id").alias("spellings"),
        _low_cardinality_count_distinct("source_file").alias("files"),
        _low_cardinality_count_distinct("billing_month").alias("months"),
        F.min("row_id").alias("first_row_id"),
        when(is_exact_duplicate, "identical").otherwise("restated").alias("kind"),
        (F.sum("fees") - min_by("first_fee", "row_id"))
        .cast(FEE_TOTAL_TYPE)
        .alias("extra_fee"),
    )
    return per_parcel.filter(col("row_count") > 1)


def _low_cardinality_count_distinct(col_name: str) -> Column:
    """Count the distinct values of a low-cardinality column.

    Avoids the row expansion caused by multiple ``count_distinct`` aggregates.
    """
    return size(collect_set(col_name)).cast("bigint")


def reconcile_with_query_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels in the operations data that are missing or different in the finance extract."""
    ops_records = extract_response_records(read_table(spark, data_dir, "query_results"))
    return find_disputed_parcels(read_shipments(spark, data_dir), ops_records)


def find_disputed_parcels(shipments: DataFrame, ops_records: DataFrame) -> DataFrame:
    """Return discrepancies between each parcel's latest operations and finance records.

    A null status or weight does not count as a mismatch.
    """
    compare_cols = ["status", "weight"]
    with_tracking_id = ops_records.filter(col("tracking_id").isNotNull())
    latest_ops = get_max_row_per_key(
        with_tracking_id,
        ["tracking_id"],
        ["retrieved_at", "result_id", "item_no"],
        compare_cols,
    ).select(
        "tracking_id",
        "result_id",
        *(col(name).alias(f"ops_{name}") for name in compare_cols),
    )
    latest_finance = latest_statements(shipments, compare_cols).select(
        "tracking_id",
        "row_id",
        *(col(name).alias(f"finance_{name}") for name in compare_cols),
    )
    finding = (
        when(col("row_id").isNull(), "not_billed")
        .when(col("ops_status") != col("finance_status"), "status_differs")
        .when(col("ops_weight") != col("finance_weight"), "weight_differs")
    )
    joined = latest_ops.join(latest_finance, "tracking_id", "left")
    classified = joined.select(
        "tracking_id", finding.alias("finding"), *joined.columns[1:]
    )
    return classified.filter(col("finding").isNotNull())
