"""Load a folder of billing CSV files into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.errors import InputError
from laneledger.sinks.tables import read_with_schema, write_table
from laneledger.sources.csv_lines import read_csv_folder
from laneledger.sources.extract import (
    accepted_records,
    align_records,
    get_invalid_records,
)


def ingest_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Union the folder's CSV files by column name, write the result, and return the accepted rows.

    The text is parsed once and written to ``extract``, partitioned by ``verdict``. Overlong or
    unparseable records are also written to ``quarantined_records``.
    Columns outside the extract schema are preserved in the ``other_columns`` map.

    Raises:
        InputError: The folder contains no CSV files.
    """
    aligned = align_records(read_csv_folder(spark, input_dir))
    stored = write_table(aligned, f"{output_dir}/extract", partition_by=["verdict"])
    write_table(get_invalid_records(stored), f"{output_dir}/quarantined_records")
    return accepted_records(stored)


def require_empty_quarantine(spark: SparkSession, output_dir: str) -> None:
    """Raise ``InputError`` if ``ingest_folder`` quarantined any records."""
    path = f"{output_dir}/quarantined_records"
    if count := read_with_schema(spark, path, "verdict string").count():
        raise InputError(f"{count} records cannot be read. They are listed in {path}")
