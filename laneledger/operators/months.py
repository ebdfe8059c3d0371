"""Comparisons between consecutive billing months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    collect_list,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)


def list_billing_months(parcels: DataFrame) -> list[date]:
    """Collect the distinct billing months in ascending order."""
    return sorted(
        month for (month,) in parcels.select("billing_month").distinct().collect()
    )


def billing_months_array(parcels: DataFrame) -> Column:
    """Return a lazily evaluated scalar subquery for the sorted array of distinct billing months."""
    months = parcels.select("billing_month").distinct()
    return months.select(sort_array(collect_list("billing_month"))).scalar()


def get_latest_month(parcels: DataFrame) -> Column:
    """Return the latest billing month as a literal, so filters on it can be pushed down."""
    return lit(parcels.agg(F.max("billing_month")).first()[0]).cast("date")


def filter_by_months(df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter ``df`` to the given billing months."""
    return df.filter(col("billing_month").isin(*months))


def compute_month_fingerprints(
    df: DataFrame, columns: Sequence[str], aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Compute a per-month ``fingerprint`` of ``columns`` for change detection.

    ``columns`` must include ``row_id`` so that duplicate rows do not cancel out in the XOR.
    Additional ``aggregates`` are computed in the same pass.
    """
    row_hash = xxhash64(*(part for name in columns for part in (isnull(name), name)))
    return df.groupBy("billing_month").agg(
        bit_xor(row_hash).alias("fingerprint"), *aggregates
    )


def with_previous_month(
    report: DataFrame, parcels: DataFrame, region_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the region's ``measures`` for the previous month.

    The previous month is the latest earlier month present in ``parcels``. ``previous`` is null
    if the region has no row for that month. ``report`` must have one row per region and month.
    """
    month_index = array_position(billing_months_array(parcels), col("billing_month"))
    window = Window.partitionBy(region_col).orderBy("billing_month")
    is_consecutive = lag("_month_no").over(window) == col("_month_no") - 1
    return (
        report.withColumn("_month_no", month_index)
        .withColumn(
            "previous", when(is_consecutive, lag(struct(*measures)).over(window))
        )
        .drop("_month_no")
    )
