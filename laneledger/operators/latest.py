"""Deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return ``order_by`` and ``extra_cols`` from each key's last row in sort order, nulls first.

    Uses an aggregate instead of a window, so each task shuffles only one row per key, however
    often the key repeats. Additional ``aggregates`` are computed per key in the same pass.
    """
    max_row = F.max(struct(*order_by, *extra_cols)).alias("_winner")
    grouped = df.groupBy(*keys).agg(max_row, *aggregates)
    return grouped.select(*keys, "_winner.*", *grouped.columns[len(keys) + 1 :])


def latest_statements(
    shipments: DataFrame, extra_cols: Sequence[str], aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest statement per tracking ID, by calculation time and then load order."""
    tracked = shipments.filter(col("tracking_id").isNotNull())
    return get_max_row_per_key(
        tracked, ["tracking_id"], ["calculated_at", "row_id"], extra_cols, aggregates
    )
