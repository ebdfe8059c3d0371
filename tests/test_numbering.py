"""Test distributed row numbering against the row_number window function."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    desc,
    lit,
    spark_partition_id,
)

from laneledger.operators.numbering import number_rows, get_rows_at_positions
from tests.support.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows(spark):
    """Return skewed data: most rows share one group, and most of those tie on the first sort key."""
    return spark.range(3_000).selectExpr(
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN string(id % 4) END AS kind",
        "CASE WHEN id % 3 = 0 THEN pmod(hash(id), 50) WHEN id % 30 > 1 THEN 7 END AS size",
        "id",
    )


def add_window_row_number(df, order_by):
    window = Window.partitionBy("kind").orderBy(order_by)
    return df.withColumn("position", F.row_number().over(window))


def test_number_rows_matches_window_row_number(rows):
    order_by = [desc("size"), "id"]
    numbered = number_rows(rows, ["kind"], order_by, "position")
    assert collect_sorted_rows(numbered) == collect_sorted_rows(
        add_window_row_number(rows, order_by)
    )
    partition_sizes = numbered.groupBy(spark_partition_id()).count()
    assert max(count for _, count in partition_sizes.collect()) < 1_000


def test_get_rows_at_positions_returns_matches_and_skips_missing_positions(spark, rows):
    non_null_df = rows.dropna(subset="kind")
    order_by = [asc_nulls_last("size"), "id"]
    row_numbers = (0, 1, 2, 150, 999, 2100, 2101)
    positions = [
        (kind, row_number)
        for kind in ("hot", "1", "none")
        for row_number in row_numbers
    ]
    positions_df = spark.createDataFrame(positions, "kind string, position bigint")
    actual = get_rows_at_positions(
        non_null_df, positions_df, ["kind"], order_by, block=coalesce("size", lit(99))
    )
    expected = add_window_row_number(non_null_df, order_by).join(
        positions_df, ["kind", "position"]
    )
    assert collect_sorted_rows(actual, "kind", "position", "id") == collect_sorted_rows(
        expected, "kind", "position", "id"
    )
