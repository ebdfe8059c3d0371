"""Decimal types and helpers for numeric parsing and exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    replace,
    trim,
    try_divide,
    when,
)

from laneledger.functions.text import is_full_match

WEIGHT_TYPE = "decimal(18,6)"
ROUNDED_WEIGHT_TYPE = "decimal(19,6)"
RATE_TYPE = "decimal(12,0)"
FEE_TYPE = "decimal(18,2)"
BASE_CHARGE_TYPE = "decimal(31,6)"

# The widest charge type that keeps all eight decimal places when surcharged and then compared.
LOAD_CHARGE_TYPE = "decimal(33,6)"

FEE_TOTAL_TYPE = "decimal(38,2)"
WEIGHT_TOTAL_TYPE = "decimal(38,6)"
BASE_TOTAL_TYPE = "decimal(38,6)"
AMOUNT_TOTAL_TYPE = "decimal(38,8)"

# Spark loses a digit of scale when adding precision-38 decimals, so narrow the operands first.
_AMOUNT_OPERAND_TYPE = "decimal(37,8)"


def strip_thousands_separators(text: Column) -> Column:
    """Remove the thousands separators from a formatted number."""
    return replace(text, lit(","))


def parse_integer(text: Column, max_digits: int = 18) -> Column:
    """Parse a formatted integer such as ``12,500``, returning null if invalid."""
    digits = trim(strip_thousands_separators(text))
    return when(
        is_full_match(digits, rf"[+-]?\d{{1,{max_digits}}}"), digits.try_cast("bigint")
    )


def rate_value(text: Column) -> Column:
    """Parse a lane rate (price per unit of weight), returning null if invalid."""
    return parse_integer(text, max_digits=12)


def parse_decimal(text: Column, result_type: str) -> Column:
    """Parse a plain decimal as ``result_type``, rounding half up; null if invalid or too large."""
    trimmed = trim(text)
    return when(
        is_full_match(trimmed, r"[+-]?(?:\d++\.?\d*+|\.\d++)"),
        trimmed.try_cast(result_type),
    )


def weight_value(text: Column) -> Column:
    """Parse a parcel weight, returning null if invalid."""
    return parse_decimal(text, WEIGHT_TYPE)


def sum_or_zero(values: Column | str, result_type: str = "bigint") -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0)).cast(result_type)


def add_amounts(left: Column, right: Column) -> Column:
    """Return ``left + right``, preserving all eight decimal places."""
    return left.cast(_AMOUNT_OPERAND_TYPE) + right.cast(_AMOUNT_OPERAND_TYPE)


def subtract_amounts(left: Column, right: Column) -> Column:
    """Return ``left - right``, preserving all eight decimal places."""
    return left.cast(_AMOUNT_OPERAND_TYPE) - right.cast(_AMOUNT_OPERAND_TYPE)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))
