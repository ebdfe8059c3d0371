"""Load a month of raw billing records into the ``shipments`` table for downstream jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, mode, trunc

from laneledger.errors import InputError, OutputError
from laneledger.filesystem import is_directory
from laneledger.functions.numbers import FEE_TYPE, parse_decimal, parse_integer
from laneledger.functions.text import parse_date, parse_time
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.numbering import number_rows
from laneledger.operators.reshaping import stack
from laneledger.sinks.tables import has_unpartitioned_data, overwrite_months
from laneledger.sources.extract import accepted_records, align_records
from laneledger.sources.layout import EXTRACT_COLUMNS, EXTRACT_LAYOUT
from laneledger.sources.tables import (
    get_first_arrivals,
    read_billing_files,
    read_shipments,
    read_table_or_empty,
    get_table_path,
)
from laneledger.workspace import materialize, new_scratch_folder

# Maps each column data type to its string parser.
_PARSERS_BY_TYPE = {
    "bigint": parse_integer,
    FEE_TYPE: lambda cell: parse_decimal(cell, FEE_TYPE),
    "date": parse_date,
    "timestamp_ntz": parse_time,
}


def load_billing_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: str | None = None,
) -> DataFrame:
    """Write the billing files to the shipments table as one month and return that month's rows.

    Other months are preserved. Row ids continue from the maximum id of the other months in the
    output table or ``data_dir``. ``received_at`` is the source file's earliest arrival time in
    ``billing_file_arrivals``.

    Args:
        month: The billing month, e.g. ``2025-05``. Defaults to the most frequent parcel
            creation month.

    Raises:
        OutputError: The table is a single file, or is unpartitioned and already contains the month.
    """
    records = accepted_records(align_records(read_billing_files(spark, data_dir)))
    typed_records = materialize(cast_extract_columns(records))
    month_start = (
        date.fromisoformat(f"{month}-01")
        if month
        else _get_most_frequent_month(typed_records)
    )
    is_target_month = col("billing_month") == month_start
    output_dir = output_dir or new_scratch_folder(spark)
    existing_shipments = stack(
        read_table_or_empty(spark, root, "shipments") for root in {data_dir, output_dir}
    )
    last_row_id = (
        existing_shipments.filter(~is_target_month).agg(F.max("row_id")).first()[0] or 0
    )
    arrival_log = read_table_or_empty(spark, data_dir, "billing_file_arrivals")
    new_shipments = to_shipments(typed_records, month_start, last_row_id, arrival_log)

    path = get_table_path(output_dir, "shipments")
    if not has_unpartitioned_data(spark, path):
        return overwrite_months(new_shipments, path).filter(is_target_month)
    is_new_month = read_shipments(spark, output_dir).filter(is_target_month).isEmpty()
    if not (is_new_month and is_directory(spark, path)):
        raise OutputError(
            f"{path} cannot take the month {month_start} without being rewritten"
        )
    new_shipments.write.mode("append").parquet(path)
    return read_shipments(spark, output_dir).filter(is_target_month)


def cast_extract_columns(records: DataFrame) -> DataFrame:
    """Cast the extract's string columns to their schema types. Invalid values become null."""
    return records.withColumns(
        {
            name: _PARSERS_BY_TYPE[dtype](col(name))
            for _, name, dtype in EXTRACT_LAYOUT
            if dtype in _PARSERS_BY_TYPE
        }
    )


def to_shipments(
    typed_records: DataFrame,
    month: date | None,
    last_row_id: int,
    arrival_log: DataFrame,
) -> DataFrame:
    """Assign sequential row ids after ``last_row_id`` in file order and add ``received_at``.

    A file missing from the arrival log falls back to the latest timestamp in its records, which
    is the earliest it could have arrived.
    """
    max_event_time = F.max(greatest("calculated_at", "created_at")).alias("last_named")
    file_times = typed_records.groupBy("file_name").agg(max_event_time)
    file_times = materialize(
        file_times.join(get_first_arrivals(arrival_log), "file_name", "left")
    )
    month_start = col("billing_month").cast("timestamp_ntz")
    with_month = typed_records.withColumn("billing_month", lit(month).cast("date"))
    numbered = number_rows(
        with_month, ["billing_month"], ["file_name", "line_no"], "position"
    )
    return numbered.join(broadcast_if_small(file_times), "file_name").select(
        (col("position") + last_row_id).alias("row_id"),
        "billing_month",
        col("file_name").alias("source_file"),
        coalesce("received_at", "last_named", month_start).alias("received_at"),
        *EXTRACT_COLUMNS,
    )


def _get_most_frequent_month(typed_records: DataFrame) -> date | None:
    created_month = trunc(col("created_at").cast("date"), "month")
    record_count, month = typed_records.agg(
        count("*"), mode(created_month, deterministic=True)
    ).first()
    if record_count and month is None:
        raise InputError(
            "No record has a time of creation, so the billing month must be given"
        )
    return month
