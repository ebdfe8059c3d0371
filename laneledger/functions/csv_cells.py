"""Column expressions for parsing CSV records into cells.

Billing files are validated by the cell count of each record, which Spark's CSV reader does not
expose. A quote is special only at the start of a cell; elsewhere it is a literal character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from laneledger.functions.text import is_full_match, null_if_missing

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_CELL_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"'
_CELL_PATTERN = rf'(?:{_QUOTED_CELL_PATTERN}|(?!")[^,]*+)'
_LEADING_CELLS_PATTERN = rf"(?:{_CELL_PATTERN},)*+"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def split_cells(record: Column) -> Column:
    """Split a record into unquoted, untrimmed cells. An empty record yields one empty cell."""
    cell_pattern = lit(rf"((?:{_QUOTED_CELL_PATTERN})?+[^,]*+),")
    raw_cells = regexp_extract_all(concat(record, lit(",")), cell_pattern)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def parse_header(record: Column) -> Column:
    """Parse the column names from a header record."""
    return split_cells(strip_byte_order_mark(record))


def value_cells(record: Column) -> Column:
    """Split a record into cells, converting missing values to null."""
    return transform(split_cells(record), null_if_missing)


def all_cells_null(cells: Column) -> Column:
    """Return whether all of a record's ``value_cells`` are null."""
    return forall(cells, lambda cell: cell.isNull())


def ends_inside_quotes(text: Column) -> Column:
    """Return whether a record prefix ends inside an unclosed quoted cell."""
    return text.contains('"') & is_full_match(
        text, rf'{_LEADING_CELLS_PATTERN}"{_QUOTED_CONTENT_PATTERN}'
    )


def has_valid_quotes(record: Column) -> Column:
    """Return whether every quoted cell closes right before a comma or the end of the record."""
    return ~record.contains('"') | is_full_match(
        record, _LEADING_CELLS_PATTERN + _CELL_PATTERN
    )


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if any, from a file's first record."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )
