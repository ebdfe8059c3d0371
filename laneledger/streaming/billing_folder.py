"""Incrementally ingest billing files, appending each to a table exactly once."""

from __future__ import annotations

from functools import partial
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from laneledger.filesystem import escape_glob, exists
from laneledger.functions.numbers import WEIGHT_TOTAL_TYPE, sum_or_zero
from laneledger.operators.reshaping import create_local_df
from laneledger.sinks.tables import read_with_schema
from laneledger.sinks.versioned import PendingVersion, VersionedStore
from laneledger.sources.csv_lines import list_csv_files, read_csv_files
from laneledger.sources.extract import (
    ALIGNED_SCHEMA,
    accepted_records,
    align_records,
    get_invalid_records,
)
from laneledger.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS
from laneledger.streaming.runner import await_queries, start_versioned_stream

_FILES_PER_BATCH = 1_000
_FILE_QUEUE_SCHEMA = "file_name string"
_POLL_INTERVAL_SECONDS = 5


def ingest_new_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Ingest CSV files added since the last run and return per-file totals for all files."""
    folder = f"{output_dir}/arrived_files"
    await_queries(
        start_folder_ingest(spark, input_dir, folder, files_per_batch=files_per_batch)
    )
    return compute_totals_by_file(read_ingested_rows(spark, folder))


def start_folder_ingest(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    *,
    files_per_batch: int = _FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch ``input_dir`` for complete CSV files, ingest them and quarantine invalid records.

    Spark's CSV streaming source applies one schema to all files and skips certain file names.
    The stream therefore carries only the names of new files, and each batch is parsed using its
    files' own headers. If ``interval`` is set, ``input_dir`` is polled every few seconds.
    """
    queue_path = f"{folder}/announced_files"
    enqueue_files = partial(
        _enqueue_new_files, spark, input_dir, queue_path, files_per_batch
    )
    enqueue_files()
    reader = spark.readStream.schema(_FILE_QUEUE_SCHEMA).options(
        maxFilesPerTrigger=1, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    file_names = reader.parquet(escape_glob(queue_path))
    query = start_versioned_stream(
        file_names, folder, partial(_append_files, input_dir), interval=interval
    )

    def poll_input_dir() -> None:
        try:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                enqueue_files()
        finally:
            query.stop()

    if interval:
        Thread(target=poll_input_dir, daemon=True).start()
    return query


def read_ingested_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted rows from all files ingested so far."""
    ingested = VersionedStore(spark, folder).log("extract", ALIGNED_SCHEMA)
    return accepted_records(ingested).drop("version")


def compute_totals_by_file(df: DataFrame) -> DataFrame:
    """Aggregate record counts, distinct destinations and total weight by source file."""
    return df.groupBy("file_name").agg(
        count("*").alias("record_count"),
        count("tracking_id").alias("tracked_records"),
        count_distinct("dest").alias("destinations"),
        sum_or_zero("weight", WEIGHT_TOTAL_TYPE).alias("total_weight"),
    )


def _enqueue_new_files(
    spark: SparkSession, input_dir: str, path: str, per_file: int
) -> None:
    file_names = create_local_df(
        spark, zip(list_csv_files(spark, input_dir)), _FILE_QUEUE_SCHEMA
    )
    if exists(spark, path):
        file_names = file_names.join(
            read_with_schema(spark, path, _FILE_QUEUE_SCHEMA), "file_name", "left_anti"
        )
        if file_names.isEmpty():
            return
    file_names.coalesce(1).write.mode("append").option(
        "maxRecordsPerFile", per_file
    ).parquet(path)


def _append_files(input_dir: str, arrivals: DataFrame, step: PendingVersion) -> None:
    if file_names := sorted({name for (name,) in arrivals.collect()}):
        aligned = align_records(read_csv_files(step.store.spark, input_dir, file_names))
        ingested = step.write("extract", aligned, partition_by=["verdict"])
        step.write("quarantined_records", get_invalid_records(ingested))
