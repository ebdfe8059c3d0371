"""Helpers for unioning DataFrames and unpivoting columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, explode, inline, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so executors do not need Python."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Build a ``select`` generator with one row per variant. All must have the same columns."""
    structs = (
        struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, treating null as false."""
    arrays = (
        when(cond, lit([name])).otherwise(array()) for name, cond in conditions.items()
    )
    return concat(*arrays)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so it is not inlined in later filters."""
    return explode(array(expr))
