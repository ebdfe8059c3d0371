"""Parquet table writers with full or dynamic partition overwrite."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from laneledger.errors import OutputError
from laneledger.filesystem import list_entry_names, escape_glob, is_directory

# Name patterns for Spark's data files, commit artifacts and partition directories.
_DATA_FILE_PATTERN = re.compile(r"part-\d+-[0-9a-f-]{36}[-.]c\d+(\.\w+)+")
_COMMIT_ARTIFACT_PATTERN = re.compile(
    r"_SUCCESS|_temporary|\.spark-staging-[0-9a-f-]{36}"
)
_PARTITION_DIR_PATTERN = re.compile(r"\w+=.*")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``df``, and read it back."""
    create_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return read_with_schema(df.sparkSession, path, df.schema)


def overwrite_months(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``billing_month`` partitions present in ``df``, and return the full table."""
    return overwrite_partitions(df, path, "billing_month")


def overwrite_partitions(df: DataFrame, path: str, column: str) -> DataFrame:
    """Overwrite only the partitions present in ``df``, and return the full table.

    Raises:
        OutputError: The table is unpartitioned, so Spark would no longer read its existing rows.
    """
    if has_unpartitioned_data(df.sparkSession, path):
        raise OutputError(
            f"{path} is not divided by {column}, so no part of it can be replaced"
        )
    writer = create_overwrite_writer(df, path).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(column).parquet(path)
    return read_with_schema(df.sparkSession, path, df.schema)


def has_unpartitioned_data(spark: SparkSession, path: str) -> bool:
    """Return whether a table has data outside of partition directories."""
    visible_names = (
        name
        for name in list_entry_names(spark, path)
        if not name.startswith((".", "_"))
    )
    return not all(map(_PARTITION_DIR_PATTERN.fullmatch, visible_names))


def create_overwrite_writer(
    df: DataFrame, path: str, renamed_pattern: re.Pattern | None = None
) -> DataFrameWriter:
    """Create a writer in static overwrite mode, regardless of the session's defaults.

    Args:
        renamed_pattern: Matches the paths, relative to ``path``, that the job renames Spark's
            output to. Directory paths end with a slash.

    Raises:
        OutputError: Overwriting ``path`` would delete a file or directory that no job wrote.
    """
    subdirs = [""]
    for subdir in subdirs:
        for name in list_entry_names(df.sparkSession, f"{path}/{subdir}"):
            if _DATA_FILE_PATTERN.fullmatch(name) or _COMMIT_ARTIFACT_PATTERN.fullmatch(
                name
            ):
                continue
            is_dir = is_directory(df.sparkSession, f"{path}/{subdir}{name}")
            relative_path = subdir + name + "/" * is_dir
            is_partition = is_dir and _PARTITION_DIR_PATTERN.fullmatch(name)
            if not (
                is_partition
                or (renamed_pattern and renamed_pattern.fullmatch(relative_path))
            ):
                raise OutputError(
                    f"{path} is not replaced, because it holds {relative_path}"
                )
            if is_dir:
                subdirs.append(relative_path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table with an explicit schema, preserving its column order even if partitioned."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(struct_type).parquet(escape_glob(path))
    return df if df.columns == struct_type.names else df.select(*struct_type.names)
