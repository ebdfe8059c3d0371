"""Run saved queries on shipments and parse stored responses from the operations service."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from laneledger.sinks.tables import write_table
from laneledger.sources.query_results import extract_response_records, unusable_answers
from laneledger.sources.saved_queries import run_saved_query
from laneledger.sources.tables import read_shipments, read_table
from laneledger.terms import RETURNED
from laneledger.workspace import resolve_output_path

WEIGHT_BY_DESTINATION_SQL = """
    SELECT dest, count(*) AS parcel_rows, CAST(sum(weight) AS DECIMAL(38, 6)) AS total_weight
    FROM {shipments}
    WHERE created_at >= CAST(:from_time AS TIMESTAMP_NTZ)
      AND created_at < CAST(:to_time AS TIMESTAMP_NTZ)
      AND status = :status
      AND weight >= :min_weight
    GROUP BY dest
"""


def parameterized_query(
    spark: SparkSession,
    data_dir: str,
    *,
    from_time: datetime = datetime(2025, 2, 1),
    to_time: datetime = datetime(2025, 4, 1),
    status: str = RETURNED,
    min_weight: Decimal = Decimal("0.5"),
) -> DataFrame:
    """Run a saved query that aggregates parcels by destination for a status and time range."""
    parameters = {
        # Pass timestamps as strings because Spark would apply a time zone to a datetime.
        "from_time": from_time.isoformat(),
        "to_time": to_time.isoformat(),
        "status": status,
        "min_weight": min_weight,
    }
    tables = {"shipments": read_shipments(spark, data_dir)}
    return run_saved_query(spark, WEIGHT_BY_DESTINATION_SQL, parameters, tables)


def json_result_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the stored JSON responses into records and quarantine invalid responses."""
    responses = read_table(spark, data_dir, "query_results")
    write_table(
        unusable_answers(responses),
        resolve_output_path(spark, output_dir, "unusable_answers"),
    )
    return extract_response_records(responses)
