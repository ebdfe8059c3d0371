"""Corpus table readers. Each table is a Parquet file or directory, ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from laneledger.filesystem import escape_glob
from laneledger.operators.joins import size_in_bytes
from laneledger.sources.tables import get_table_path

# A single file smaller than this cannot be split, and would leave all but one core idle.
_SINGLE_ROW_GROUP_BYTES = 2**26


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    docs = _read_table(spark, data_dir, "documents")
    if size_in_bytes(docs) < _SINGLE_ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``toxic`` (0 or 1)."""
    return _read_table(spark, data_dir, "labels")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from the training data: ``item_id`` and ``text``."""
    return _read_table(spark, data_dir, "benchmark")


def is_held_out() -> Column:
    """Return whether a row is in the 25% holdout set. Rows with a null id are always held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return coalesce(fold == 2, lit(True))


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(get_table_path(data_dir, name)))
