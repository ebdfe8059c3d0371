"""Parse the finance extract from CSV files with varying column layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    get,
    is_valid_utf8,
    lit,
    map_from_arrays,
    size,
    transform,
    transform_values,
    when,
)

from laneledger.functions.csv_cells import (
    all_cells_null,
    has_valid_quotes,
    parse_header,
    value_cells,
)
from laneledger.functions.numbers import WEIGHT_TYPE, weight_value
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.reshaping import evaluate_once
from laneledger.sources.csv_lines import CsvLines
from laneledger.sources.layout import EXTRACT_COLUMNS, EXTRACT_HEADERS

# Maximum number of leading columns to keep from each file.
MAX_KEPT_COLUMNS = 36

# Record validation statuses. Records with any status other than ACCEPTED are quarantined.
ACCEPTED = "accepted"
OVERLONG = "overlong"
UNREADABLE = "unreadable"

_CELLS_SCHEMA = ", ".join(
    f"{name} {WEIGHT_TYPE if name == 'weight' else 'string'}"
    for name in EXTRACT_COLUMNS
)
ALIGNED_SCHEMA = (
    f"file_name string, line_no bigint, {_CELLS_SCHEMA}, other_columns map<string,string>,"
    " verdict string, line_text string"
)


def parse_file_layouts(headers: DataFrame) -> DataFrame:
    """Parse each file's header into a column layout.

    Returns:
        One row per file: ``width`` (column count), ``positions`` (0-based index of each extract
        column among the kept columns, or -1 if absent) and ``other_positions`` (a map from each
        remaining kept header to its index).
    """
    kept_headers = F.slice("names", 1, MAX_KEPT_COLUMNS)
    expected_headers = lit(EXTRACT_HEADERS)
    extra_headers = array_except(kept_headers, expected_headers)

    def get_position(header: Column) -> Column:
        return (array_position(kept_headers, header) - 1).cast("int")

    return headers.withColumn("names", parse_header(col("line_text"))).select(
        "file_name",
        size("names").alias("width"),
        transform(expected_headers, get_position).alias("positions"),
        map_from_arrays(extra_headers, transform(extra_headers, get_position)).alias(
            "other_positions"
        ),
    )


def parse_record_cells(lines: CsvLines) -> DataFrame:
    """Parse each record into ``cells`` and join it to its file's layout."""
    layouts = broadcast_if_small(
        parse_file_layouts(lines.headers), bounded_by=[lines.headers]
    )
    cells = evaluate_once(value_cells(col("line_text")))
    return lines.records.join(layouts, "file_name").withColumn("cells", cells)


def is_overlong() -> Column:
    """Return whether a row from ``parse_record_cells`` has more cells than its header."""
    return size("cells") > col("width")


def align_records(lines: CsvLines) -> DataFrame:
    """Validate non-blank records and align them to the extract schema.

    A record is blank if all of its cells are null, including those beyond the kept columns.
    Cells remain strings to preserve leading zeros; only the weight is parsed as a number.

    Returns:
        ``file_name``, ``line_no``, the extract columns, and ``other_columns``, a map of the
        remaining kept cells keyed by header. Records whose ``verdict`` is not ``accepted`` also
        keep their raw ``line_text``.
    """
    text, cells = col("line_text"), col("cells")
    is_unreadable = ~has_valid_quotes(text) | ~is_valid_utf8(text)
    column_exprs = {
        name: get(cells, col("positions")[index])
        for index, name in enumerate(EXTRACT_COLUMNS)
    }
    column_exprs["weight"] = weight_value(column_exprs["weight"])
    status = (
        when(is_overlong(), OVERLONG)
        .when(is_unreadable, UNREADABLE)
        .otherwise(ACCEPTED)
    )
    is_invalid = col("verdict") != ACCEPTED
    return (
        parse_record_cells(lines)
        .withColumn("verdict", status)
        .filter(~all_cells_null(cells) | is_invalid)
        .select(
            "file_name",
            "line_no",
            *(expr.alias(name) for name, expr in column_exprs.items()),
            transform_values(
                "other_positions", lambda _, position: get(cells, position)
            ).alias("other_columns"),
            "verdict",
            when(is_invalid, text).alias("line_text"),
        )
    )


def accepted_records(aligned_records: DataFrame) -> DataFrame:
    """Return the rows from ``align_records`` that passed validation."""
    return aligned_records.filter(col("verdict") == ACCEPTED).drop(
        "verdict", "line_text"
    )


def get_invalid_records(aligned_records: DataFrame) -> DataFrame:
    """Return the rows from ``align_records`` to quarantine, with their raw text."""
    invalid_records = aligned_records.filter(col("verdict") != ACCEPTED)
    return invalid_records.select("file_name", "line_no", "verdict", "line_text")
