"""Deliver priced parcels as CSV files using finance's column headers and file names."""

from __future__ import annotations

import csv
import io
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    sequence,
    substring_index,
)

from laneledger.filesystem import resolve_path, move_file, glob_paths, touch
from laneledger.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    BASE_TOTAL_TYPE,
    WEIGHT_TOTAL_TYPE,
    integer_divide,
    sum_or_zero,
)
from laneledger.functions.text import decode_path
from laneledger.operators.joins import with_counts
from laneledger.plans.billing.export import (
    get_all_buckets,
    chunk_file_name,
    build_export_rows,
    compute_chunk_boundaries,
    require_complete_export,
    whole_chunks,
)
from laneledger.plans.billing.headings import FINANCE_HEADERS
from laneledger.plans.billing.pricing import load_priced_shipments
from laneledger.session import required_settings
from laneledger.sinks.csv_files import create_csv_writer, read_written_csv
from laneledger.sinks.tables import write_table
from laneledger.terms import STANDARD_POLICY, BillingPolicy
from laneledger.workspace import materialize, new_scratch_folder

_CHUNK_KEYS = ["bucket", "chunk_no"]

# Each task writes one file. Allowing more concurrent writers than that avoids re-sorting its rows.
_PRESERVE_ORDER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

# Matches a bucket directory or a numbered file inside it.
_DELIVERY_PATH_PATTERN = re.compile(r"[^/]+/|([^/]+)/\1_\d+\.csv")


def deliver_finance_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Price all shipments, write them as finance's numbered files, and return the manifest."""
    priced = load_priced_shipments(spark, data_dir, policy)
    return write_delivery(priced, output_dir or new_scratch_folder(spark), policy)


def write_delivery(
    priced: DataFrame, output_dir: str, policy: BillingPolicy
) -> DataFrame:
    """Overwrite ``delivery/<bucket>/<bucket>_<n>.csv`` and ``delivery_manifest`` in ``output_dir``.

    Each bucket ends with a partially filled file, header-only if necessary, so that finance can
    tell it has received every file. The manifest is built by reading the files back.

    Raises:
        OutputError: The directory contains something other than a previous delivery.
        ControlTotalError: The files do not contain every priced row exactly once.
    """
    spark = priced.sparkSession
    delivery_dir = f"{output_dir}/delivery"
    rows = build_export_rows(priced, replace(policy, finance_headings=True))
    schema_df = rows.drop("bucket", "row_id")
    chunks = compute_chunk_boundaries(rows, policy)
    counts = chunks.groupBy("bucket").agg(F.sum("count").alias("count"))
    bucket_sizes = with_counts(get_all_buckets(spark, policy), counts, ["bucket"])
    chunk_numbers = sequence(
        lit(1), integer_divide(col("count"), policy.rows_per_file) + 1
    )
    files = bucket_sizes.withColumn("chunk_no", explode(chunk_numbers))
    files = materialize(files.select(chunk_file_name(), *_CHUNK_KEYS, "count"))

    file_key = md5(chunk_file_name())
    with whole_chunks(rows, chunks, policy) as sorted_rows, required_settings(
        spark, _PRESERVE_ORDER_CONF
    ):
        output_df = sorted_rows.select(file_key.alias("file_key"), *schema_df.columns)
        writer = create_csv_writer(
            output_df, delivery_dir, FINANCE_HEADERS, _DELIVERY_PATH_PATTERN
        )
        writer.option("maxRecordsPerFile", 0).partitionBy("file_key").csv(delivery_dir)
    _rename_part_files(
        spark,
        delivery_dir,
        dict(files.select(file_key, "file_name").collect()),
        schema_df.columns,
    )

    manifest = _build_manifest(
        files.drop("count"), read_written_csv(schema_df, delivery_dir, "/*/*.csv")
    )
    manifest = write_table(manifest, f"{output_dir}/delivery_manifest")
    require_complete_export(
        manifest, files.filter("chunk_no = 1").agg(F.sum("count")).first()[0]
    )
    return manifest


def _rename_part_files(
    spark: SparkSession,
    delivery_dir: str,
    file_names: dict[str, str],
    columns: list[str],
) -> None:
    """Rename each key's single part file, or write a header-only file if the key has no rows."""
    part_paths = glob_paths(spark, delivery_dir, "file_key=*/part-*")
    paths_by_key = {
        path.rpartition("file_key=")[2].partition("/")[0]: path for path in part_paths
    }
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(
        FINANCE_HEADERS.get(c, c) for c in columns
    )
    for key, name in file_names.items():
        if key in paths_by_key:
            move_file(spark, paths_by_key[key], f"{delivery_dir}/{name}")
            file_system, partition_dir = resolve_path(
                spark, f"{delivery_dir}/file_key={key}"
            )
            file_system.delete(partition_dir, False)
        else:
            touch(spark, f"{delivery_dir}/{name}", header.getvalue().encode())


def _build_manifest(files: DataFrame, records: DataFrame) -> DataFrame:
    charge_matches = col("billed_weight") * col("rate_used") == col("base_charge")
    # A multiline CSV file is read by a single task, so the generated id follows its row order.
    file_stats = (
        records.withColumn("serial", monotonically_increasing_id())
        .groupBy(col("_metadata.file_name").alias("encoded_name"))
        .agg(
            count("*").alias("rows"),
            min_by("tracking_id", "serial").alias("first_id"),
            max_by("tracking_id", "serial").alias("last_id"),
            F.sum("billed_weight").alias("weight"),
            F.sum("base_charge").alias("base"),
            F.sum("return_charge").alias("returned"),
            count_if(charge_matches).alias("checked"),
        )
    )
    join_condition = substring_index("file_name", "/", -1) == decode_path(
        col("encoded_name")
    )
    return (
        files.join(file_stats, join_condition, "left")
        .groupBy(*files.columns)
        .agg(
            sum_or_zero("rows").alias("row_count"),
            F.max("first_id").alias("first_tracking_id"),
            F.max("last_id").alias("last_tracking_id"),
            sum_or_zero("weight", WEIGHT_TOTAL_TYPE).alias("weight_total"),
            sum_or_zero("base", BASE_TOTAL_TYPE).alias("base_total"),
            sum_or_zero("returned", AMOUNT_TOTAL_TYPE).alias("return_total"),
            sum_or_zero("checked").alias("checked_rows"),
        )
    )
