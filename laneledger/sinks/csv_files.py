"""CSV writers for reports and downstream exports."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter

from laneledger.filesystem import escape_glob
from laneledger.sinks.tables import create_overwrite_writer

# Escape quotes by doubling, keep surrounding whitespace and match the extract's timestamp format.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

_TIMESTAMP_TYPE = "timestamp_ntz"


def write_report(
    rows: DataFrame,
    path: str,
    order: Sequence[str],
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the CSV report at ``path`` with ``rows`` in ascending order, and read it back."""
    create_csv_writer(rows.orderBy(*order), path, headings).csv(path)
    return read_written_csv(rows, path)


def write_folders(
    rows: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str],
    order: Sequence[Column | str],
    rows_per_file: int,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the export at ``path`` with partitioned CSV files, and read it back.

    Each task sorts and writes its own rows, so no shuffle is needed regardless of partition size.
    Rows are sorted by ``order`` within each file.
    """
    writer = create_csv_writer(
        rows.sortWithinPartitions(*partition_by, *order), path, headings
    )
    writer.option("maxRecordsPerFile", rows_per_file).partitionBy(*partition_by).csv(
        path
    )
    return read_written_csv(rows, path)


def create_csv_writer(
    rows: DataFrame,
    path: str,
    headings: Mapping[str, str] | None,
    renamed_pattern: re.Pattern | None = None,
) -> DataFrameWriter:
    """Create a writer that overwrites ``path`` using the project's CSV dialect."""
    # Casting to string omits fractional seconds when they are zero, which no format pattern can do.
    timestamp_casts = {
        name: rows[name].cast("string")
        for name, dtype in rows.dtypes
        if dtype == _TIMESTAMP_TYPE
    }
    output_df = rows.withColumns(timestamp_casts).withColumnsRenamed(
        dict(headings or {})
    )
    return create_overwrite_writer(output_df, path, renamed_pattern).options(
        **_CSV_OPTIONS
    )


def read_written_csv(
    source_df: DataFrame, path: str, glob_suffix: str = ""
) -> DataFrame:
    """Read CSV output back, applying the source schema by position to restore column names."""
    reader = source_df.sparkSession.read.schema(source_df.schema)
    reader = reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.csv(escape_glob(path) + glob_suffix)
