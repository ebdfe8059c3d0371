"""Saved SQL queries with named parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from laneledger.errors import InputError


def run_saved_query(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, object],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Run a query, resolving ``{name}`` from ``tables`` and ``:name`` from ``parameters``.

    Parameters are bound as values after the query is parsed, which prevents SQL injection.
    No state is kept between runs.

    Raises:
        InputError: The query references a parameter that was not provided.
    """
    try:
        return spark.sql(query, args=dict(parameters), **tables)
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        name = error.getMessageParameters()["name"]
        raise InputError(f"The saved query needs the parameter '{name}'") from error
