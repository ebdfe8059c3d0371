"""Split wide rows into partitions small enough to sort in memory.

A priced row is several times larger in a shuffle or spill than in Parquet, so rows are
repartitioned through a scratch table, which is deleted when the context exits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, spark_partition_id

from laneledger.session import default_settings, required_settings, task_memory
from laneledger.sinks.tables import read_with_schema
from laneledger.workspace import new_scratch_folder, short_lived_scratch

# Session config key for the maximum rows sorted per task. A priced row takes about a kilobyte.
SORT_LIMIT_KEY = "spark.laneledger.rowsPerSort"
_DEFAULT_SORT_LIMIT = 500_000

# Sort memory per row, allowing for pointers and the last, partially filled page.
_BYTES_PER_SORTED_ROW = 1536

# Below this row count, small-file overhead outweighs the savings from avoiding spills.
_LEAST_PORTION = 10_000

_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

# Concurrent writers keep a file open per output partition, avoiding a sort by partition key.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# This AQE rule prunes empty stages from the plan, which would drop a caller's observed metrics.
_KEEP_OBSERVATIONS_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}

_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

_TASK_PER_BUCKET_CONF = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1),
}


@contextmanager
def in_portions(
    rows: DataFrame, partition_by: Sequence[str], rows_per_file: int
) -> Iterator[DataFrame]:
    """Limit each task to ``_compute_rows_per_sort`` rows within the context.

    Small input splits are usually enough. Input that cannot be split finely enough, such as files
    with large row groups, is first staged as smaller files partitioned by ``partition_by``.
    """
    spark = rows.sparkSession
    max_rows = _compute_rows_per_sort(spark, rows_per_file)
    with default_settings(spark, _SMALL_SPLITS_CONF | _CONCURRENT_WRITERS_CONF):
        partition_counts = rows.select(lit(0)).groupBy(spark_partition_id()).count()
        with required_settings(spark, _KEEP_OBSERVATIONS_CONF):
            within_limit = partition_counts.filter(col("count") > max_rows).isEmpty()
        if within_limit:
            yield rows
            return
        with short_lived_scratch(spark):
            path = new_scratch_folder(spark)
            writer = rows.write.options(compression="zstd", maxRecordsPerFile=max_rows)
            writer.partitionBy(*partition_by).parquet(path)
            with required_settings(spark, _TASK_PER_FILE_CONF):
                yield read_with_schema(spark, path, rows.schema)


def _compute_rows_per_sort(spark: SparkSession, rows_per_file: int) -> int:
    """Compute the per-task row limit from ``SORT_LIMIT_KEY`` and the available task memory.

    The limit is rounded down to whole files, with a minimum of one. If even one file's rows do
    not fit in memory, the memory limit applies and files are smaller.
    """
    row_capacity = max(task_memory(spark) // _BYTES_PER_SORTED_ROW, _LEAST_PORTION)
    limit = min(
        int(spark.conf.get(SORT_LIMIT_KEY, str(_DEFAULT_SORT_LIMIT))), row_capacity
    )
    return min(max(limit // rows_per_file, 1) * rows_per_file, row_capacity)


@contextmanager
def in_numbered_tasks(
    rows: DataFrame, task: Column, tasks: int, order: Sequence[Column | str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` with one partition per ``task`` in ``[0, tasks)``, sorted by ``order``."""
    spark = rows.sparkSession
    table = f"laneledger_{uuid4().hex}"
    # Buckets are assigned by hash, so each task needs a key that hashes to its bucket. With 64
    # candidates per bucket, the probability that a given bucket has no key is about e^-64.
    candidates = spark.range(64 * tasks).groupBy(
        pmod(F.hash("id"), lit(tasks)).alias("_task")
    )
    bucket_keys = broadcast(candidates.agg(F.min("id").alias("_key")))
    keyed = rows.join(bucket_keys, task == col("_task")).drop("_task")
    with (
        short_lived_scratch(spark),
        default_settings(spark, _SMALL_SPLITS_CONF | _CONCURRENT_WRITERS_CONF),
        required_settings(spark, _TASK_PER_BUCKET_CONF),
    ):
        writer = keyed.write.format("parquet").bucketBy(tasks, "_key")
        writer.saveAsTable(table, path=new_scratch_folder(spark), compression="zstd")
        try:
            # Spark only uses a bucketed scan if the plan references the bucket key.
            yield spark.table(table).sortWithinPartitions(*order, "_key").drop("_key")
        finally:
            spark.sql(f"DROP TABLE {table}")
