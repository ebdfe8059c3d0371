"""Read CSV files as numbered raw text records, without parsing their cells."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
)

from laneledger.errors import InputError
from laneledger.filesystem import copy, escape_glob, list_file_names, resolve_path
from laneledger.functions.text import decode_path
from laneledger.operators.joins import broadcast_if_small
from laneledger.sources.csv_records import records_from_splits
from laneledger.workspace import materialize, new_scratch_folder

_CSV_SUFFIX = ".csv"

# Paths that Spark's readers either skip as hidden or incomplete, or cannot open.
_UNREADABLE_PATH_PATTERN = re.compile(r"(?:^|/)[._]|:|\._COPYING_\Z")


@dataclass(frozen=True)
class CsvLines:
    """Raw CSV records, as rows of ``file_name``, ``line_no`` and ``line_text``.

    Attributes:
        headers: The first record of each file.
        records: The data records that follow the headers.
    """

    headers: DataFrame
    records: DataFrame


def is_billing_file(file_name: Column) -> Column:
    """Return whether a path relative to the billing directory is a top-level CSV file."""
    return file_name.endswith(_CSV_SUFFIX) & ~file_name.contains("/")


def lines_from_table(billing_lines: DataFrame) -> CsvLines:
    """Extract billing file headers and records from a table with one raw record per row."""
    lines = billing_lines.filter(is_billing_file(col("file_name")))
    header_keys = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    header_candidates = lines.filter(
        col("line_no") <= header_keys.select(F.max("line_no")).scalar()
    )
    headers = materialize(
        header_candidates.join(header_keys, header_keys.columns, "left_semi")
    )
    records = lines.join(broadcast_if_small(headers), header_keys.columns, "left_anti")
    return CsvLines(headers, records)


def list_csv_files(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the CSV files directly in ``directory``."""
    return sorted(
        name for name in list_file_names(spark, directory) if name.endswith(_CSV_SUFFIX)
    )


def read_csv_folder(spark: SparkSession, directory: str) -> CsvLines:
    """Read all CSV files directly in ``directory``, raising ``InputError`` if there are none."""
    if not (file_names := list_csv_files(spark, directory)):
        raise InputError(f"There is no CSV file in {directory}")
    return read_csv_files(spark, directory, file_names)


def read_csv_files(
    spark: SparkSession, directory: str, file_names: Sequence[str]
) -> CsvLines:
    """Read the given files and separate their headers from their data records."""
    records = read_records(spark, directory, file_names)
    is_header = col("line_no") == 1
    return CsvLines(materialize(records.filter(is_header)), records.filter(~is_header))


def read_records(
    spark: SparkSession, directory: str, file_names: Sequence[str]
) -> DataFrame:
    """Read UTF-8 files with LF or CRLF line endings, given paths relative to ``directory``.

    Files that Spark cannot read under their original names are staged in a scratch directory.
    """
    unreadable_names = [
        name for name in file_names if _UNREADABLE_PATH_PATTERN.search(name)
    ]
    staging_dir = new_scratch_folder(spark)
    paths = [
        f"{directory}/{name}"
        for name in file_names
        if not _UNREADABLE_PATH_PATTERN.search(name)
    ]
    for index, name in enumerate(unreadable_names):
        paths.append(f"{staging_dir}/{index}")
        copy(spark, f"{directory}/{name}", paths[-1])

    path = decode_path(col("path"))
    file_system, root = resolve_path(spark, directory)
    prefix = file_system.makeQualified(root).toUri().getPath().rstrip("/")
    relative_path = substr(
        regexp_replace(path, "^[^:]+:(//[^/]*)?", ""), lit(len(prefix) + 2)
    )
    index = regexp_extract(
        path, rf"{staging_dir.rpartition('/')[2]}/(\d+)\z", 1
    ).try_cast("int")
    original_name = coalesce(
        get(lit(unreadable_names).cast("array<string>"), index), relative_path
    )
    lines = spark.read.text(
        list(map(escape_glob, paths)), lineSep="\n", recursiveFileLookup=True
    )
    return records_from_splits(
        lines.select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_size").alias("file_size"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("text"),
        ),
        original_name,
    )
