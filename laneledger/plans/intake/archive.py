"""Archive raw billing files as tables for downstream audit, merge and load jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, max_by, md5, when

from laneledger.errors import InputError
from laneledger.filesystem import is_directory, walk_files
from laneledger.functions.csv_cells import has_valid_quotes, strip_byte_order_mark
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.reshaping import create_local_df, stack
from laneledger.sinks.tables import read_with_schema, overwrite_partitions, write_table
from laneledger.sinks.versioned import VersionedStore
from laneledger.sources.csv_lines import read_records
from laneledger.sources.layout import TABLE_SCHEMAS
from laneledger.sources.tables import (
    get_first_arrivals,
    read_table_or_empty,
    get_table_path,
)
from laneledger.workspace import materialize

_ARRIVALS_TABLE = "billing_file_arrivals"
_INVENTORY_SCHEMA = "file_name string, size bigint, changed_at bigint"


def archive_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    arrival_log: str | None = None,
    unlogged_at: datetime = datetime(2025, 6, 30),
) -> DataFrame:
    """Archive the raw records of every file under ``input_dir`` and return the full archive.

    Writes ``billing_lines`` and ``billing_file_arrivals`` to ``output_dir``. Reruns read only new
    files and those whose size or modification time changed; deleted files stay in the archive.
    A record is ``readable`` unless it contains an improperly closed quote.

    Args:
        arrival_log: Path to a Parquet table with ``file_name`` and ``received_at`` columns.
        unlogged_at: Default arrival time for files that have never appeared in an arrival log.
    """
    if not is_directory(spark, input_dir):
        raise InputError(f"There is no folder {input_dir}")
    files = create_local_df(spark, walk_files(spark, input_dir), _INVENTORY_SCHEMA)
    run_store = VersionedStore(spark, f"{output_dir}/archive_runs")
    with run_store.step() as run:
        changed_files = files.subtract(
            run_store.snapshot("inventory", _INVENTORY_SCHEMA)
        )
        lines = _overwrite_file_partitions(
            changed_files, input_dir, get_table_path(output_dir, "billing_lines")
        )
        arrivals = materialize(
            _resolve_arrival_times(files, output_dir, arrival_log, unlogged_at)
        )
        write_table(arrivals, get_table_path(output_dir, _ARRIVALS_TABLE))
        run.write("inventory", files)
    text = col("line_text")
    text_without_bom = when(col("line_no") == 1, strip_byte_order_mark(text)).otherwise(
        text
    )
    validated = lines.withColumn("readable", has_valid_quotes(text_without_bom))
    return validated.join(broadcast_if_small(arrivals), "file_name", "left")


def _overwrite_file_partitions(
    files: DataFrame, input_dir: str, path: str
) -> DataFrame:
    """Overwrite one partition per file, keyed by a hash because file names can contain any character."""
    # The prefix stops partition type inference from parsing the hash as a number.
    spark = files.sparkSession
    file_key = concat(lit("f"), md5("file_name"))
    file_rows = files.select("file_name", "size", file_key.alias("file_key")).collect()
    lines = empty_df = create_local_df(spark, [], TABLE_SCHEMAS["billing_lines"])
    if file_names := [file.file_name for file in file_rows if file.size]:
        lines = read_records(spark, input_dir, file_names)
    for empty_file_key in (file.file_key for file in file_rows if not file.size):
        write_table(empty_df, f"{path}/file_key={empty_file_key}")
    keyed_lines = lines.withColumn("file_key", file_key)
    return overwrite_partitions(keyed_lines, path, "file_key").drop("file_key")


def _resolve_arrival_times(
    files: DataFrame, output_dir: str, arrival_log: str | None, unlogged_at: datetime
) -> DataFrame:
    """Resolve each file's arrival time from the log, falling back to a previous run, then the default."""
    spark = files.sparkSession
    default_time = (
        lit(unlogged_at.isoformat()).cast("timestamp_ntz").alias("received_at")
    )
    sources = [
        files.select("file_name", default_time),
        read_table_or_empty(spark, output_dir, _ARRIVALS_TABLE),
    ]
    if arrival_log:
        logged_arrivals = read_with_schema(
            spark, arrival_log, TABLE_SCHEMAS[_ARRIVALS_TABLE]
        )
        sources.append(logged_arrivals.join(files, "file_name", "left_semi"))
    ranked = stack(
        get_first_arrivals(source.dropna()).withColumn("rank", lit(rank))
        for rank, source in enumerate(sources)
    )
    return ranked.groupBy("file_name").agg(
        max_by("received_at", "rank").alias("received_at")
    )
