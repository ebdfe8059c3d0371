"""Column expressions for cleaning, validating and parsing strings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    replace,
    translate,
    trim,
    upper,
    url_decode,
    when,
)

# Placeholders that spreadsheets and export tools write for missing values.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(cell: Column) -> Column:
    """Convert empty strings and null markers to null, leaving other values unchanged."""
    return when(~cell.isin("", *NULL_MARKERS), cell)


def is_empty(text: Column) -> Column:
    """Return whether the string is null or empty."""
    return text.isNull() | (text == "")


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only spaces."""
    return is_empty(trim(text))


def loose_key(text: Column) -> Column:
    """Normalize a key by trimming spaces and uppercasing ASCII letters only."""
    trimmed = trim(text)
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, upper(trimmed)).otherwise(
        translate(trimmed, ascii_lowercase, ascii_uppercase)
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(is_full_match(text, r"\d{4}-\d\d-\d\d"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp without time zone, returning null if invalid."""
    is_well_formed = is_full_match(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def decode_path(path: Column) -> Column:
    """Decode a file path from scan metadata, which Spark percent-encodes except for plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
