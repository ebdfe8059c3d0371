"""Exact, distributed row numbering for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from laneledger.operators.joins import broadcast_if_small, null_safe_join
from laneledger.workspace import materialize


def number_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, but distributed across tasks.

    Rows are range partitioned, sorted and materialized, which fixes the sampled range boundaries.
    A row's number is its position in its partition plus the group's row count in earlier ones.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*group).orderBy("_slice")
    offsets = materialize(
        partitioned.groupBy(*group, "_slice")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            *group,
            "_slice",
            (F.sum("_rows").over(window) - col("_last")).alias("_shift"),
        )
    )
    joined = null_safe_join(
        partitioned, broadcast_if_small(offsets), [*group, "_slice"]
    )
    return joined.select(*rows.columns, (col("_serial") + col("_shift")).alias(name))


def get_rows_at_positions(
    rows: DataFrame,
    wanted: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Return the rows at the given positions within their groups, without a full sort.

    Per-block row counts identify the blocks containing a requested position. Only those blocks
    are numbered.

    Args:
        rows: Input rows. The ``group`` columns must be non-null.
        wanted: A 1-based ``position`` and some or all of the ``group`` columns. Other columns
            are passed through. Out-of-range positions produce no row.
        block: A coarse, non-null value that is non-decreasing in ``order``, such as the date of
            a timestamp.
    """
    with_block = rows.withColumn("_block", block)
    keys = [*group, "_block"]
    offset = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_block")) - col(
        "_rows"
    )
    block_positions = materialize(
        with_block.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .withColumn("_before", offset)
        .join(wanted, [name for name in group if name in wanted.columns])
        .withColumn("_place", col("position") - col("_before"))
        .filter(col("_place").between(1, col("_rows")))
        .drop("_rows", "_before")
    )
    targets = broadcast_if_small(block_positions)
    numbered = number_rows(
        with_block.join(targets, keys, "left_semi"), keys, order, "_place"
    )
    return numbered.join(targets, [*keys, "_place"]).drop("_block", "_place")
