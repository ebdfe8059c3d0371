"""Bounded side tables that every task reads in full, such as model parameters."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from laneledger.llm.frames import stored

# URI schemes of shared storage that a Python task can open directly.
_MOUNTED = ("file",)


class SideTable(NamedTuple):
    """A table's Parquet files in row order, each as a path or a broadcast of its bytes."""

    files: list[str | Broadcast]

    @classmethod
    def of(cls, rows: DataFrame) -> SideTable:
        """Materialize ``rows`` in the shared scratch directory for tasks to read directly.

        If only Spark can access that directory, the files are broadcast instead, one at a time.
        """
        uris = sorted(stored(rows).inputFiles())
        return cls([_get_path_or_broadcast(rows.sparkSession, uri) for uri in uris])

    def read(self, *columns: str) -> pa.Table:
        """Read the given columns from all files into one Arrow table."""
        return pa.concat_tables(
            file.read(columns, use_threads=False) for file in self._opened()
        )

    def rows(self) -> Iterator[dict]:
        """Yield one row at a time, for tables with large rows."""
        for file in self._opened():
            for batch in file.iter_batches(1, use_threads=False):
                yield from batch.to_pylist()

    def _opened(self) -> Iterator[pq.ParquetFile]:
        for file in self.files:
            source = file if isinstance(file, str) else pa.BufferReader(file.value)
            with pq.ParquetFile(source) as parquet_file:
                yield parquet_file


def _get_path_or_broadcast(spark: SparkSession, uri: str) -> str | Broadcast:
    java_uri = spark._jvm.java.net.URI(uri)
    if java_uri.getScheme() in _MOUNTED:
        return java_uri.getPath()
    path = spark._jvm.org.apache.hadoop.fs.Path(java_uri)
    stream = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).open(path)
    try:
        return spark.sparkContext.broadcast(stream.readAllBytes())
    finally:
        stream.close()
