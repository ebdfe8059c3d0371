"""Column-level profiling of input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, get, lit, posexplode

from laneledger.operators.reshaping import stack


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count and non-null count of every column, in one pass per table."""
    return stack(_profile_table(table_name, df) for table_name, df in tables.items())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    names, types = (lit(list(values)) for values in zip(*df.dtypes))
    counts = df.agg(
        count("*").alias("row_count"), array(*map(count, df.columns)).alias("counts")
    )
    index = col("index")
    return counts.select(
        "row_count", posexplode("counts").alias("index", "count")
    ).select(
        lit(table_name).alias("table_name"),
        get(names, index).alias("column_name"),
        (index + 1).alias("column_no"),
        get(types, index).alias("data_type"),
        "row_count",
        col("count").alias("non_null_count"),
    )
