"""Versioned Parquet tables with atomic multi-table commits.

Transaction ``n`` writes ``<folder>/<table>/version=n`` for each of its tables, then the commit
marker ``<folder>/_commits/n``. Readers ignore versions after the latest marker, so an interrupted
transaction leaves the previous state readable and is overwritten by the next attempt. Committed
versions are never modified or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from laneledger.filesystem import list_entry_names, glob_paths, touch
from laneledger.sinks.tables import read_with_schema, create_overwrite_writer


@dataclass(frozen=True)
class VersionedStore:
    """A set of versioned tables under one directory."""

    spark: SparkSession
    folder: str

    def next_version(self) -> int:
        """Return the next version number, which is 0 for a new store."""
        commit_markers = list_entry_names(self.spark, f"{self.folder}/_commits")
        return max(
            (int(name) + 1 for name in commit_markers if name.isdigit()), default=0
        )

    @contextmanager
    def step(self) -> Iterator[PendingVersion]:
        """Begin the next version, and commit it if the block exits without an error."""
        version = self.next_version()
        yield PendingVersion(self, version)
        touch(self.spark, f"{self.folder}/_commits/{version}")

    def snapshot(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the latest snapshot of a table rewritten on every commit. Empty for a new store."""
        version = self.next_version() - 1
        if version < 0:
            return self._no_rows(schema)
        return read_with_schema(
            self.spark, f"{self.folder}/{table}/version={version}", schema
        )

    def log(self, table: str, schema: StructType | str) -> DataFrame:
        """Read an append-only table's committed rows, with the ``version`` that added each."""
        empty_df = self._no_rows(schema).withColumn("version", lit(0))
        if not list_entry_names(self.spark, f"{self.folder}/{table}"):
            return empty_df
        df = read_with_schema(self.spark, f"{self.folder}/{table}", empty_df.schema)
        return df.filter(col("version") < self.next_version())

    def latest_months(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the latest committed version of each ``billing_month`` partition."""
        latest_keys = [
            f"{month} {version}" for month, version in dict(self._months(table)).items()
        ]
        is_latest = concat_ws(" ", "billing_month", "version").isin(latest_keys)
        return self.log(table, schema).filter(is_latest).drop("version")

    def superseded_snapshots(self, table: str) -> list[str]:
        """List the directories that ``snapshot`` no longer reads and that are safe to expire."""
        latest_version = self.next_version() - 1
        names = list_entry_names(self.spark, f"{self.folder}/{table}")
        versions = sorted(int(name.removeprefix("version=")) for name in names)
        return [
            f"{self.folder}/{table}/version={v}" for v in versions if v < latest_version
        ]

    def superseded_months(self, table: str) -> list[str]:
        """List the directories ``latest_months`` no longer reads and that are safe to expire."""
        month_versions = self._months(table)
        return [
            f"{self.folder}/{table}/version={version}/billing_month={month}"
            for month, version in sorted(
                set(month_versions) - dict(month_versions).items()
            )
        ]

    def _months(self, table: str) -> list[tuple[str, int]]:
        """List ``(month, version)`` for every committed partition, in ascending order."""
        paths = glob_paths(
            self.spark, f"{self.folder}/{table}", "version=*/billing_month=*"
        )
        matches = (re.search(r"(\d+)/billing_month=([^/]*)\Z", path) for path in paths)
        next_version = self.next_version()
        return sorted(
            (match[2], int(match[1]))
            for match in matches
            if int(match[1]) < next_version
        )

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        # limit(0) lets the optimizer detect the empty relation and prune the branch.
        return self.spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class PendingVersion:
    """An uncommitted version. Reads from ``store`` still return the last committed state."""

    store: VersionedStore
    version: int

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` to this version of a table, and read them back."""
        path = f"{self.store.folder}/{table}/version={self.version}"
        create_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
        return read_with_schema(self.store.spark, path, rows.schema)
