"""Audit every file in the billing folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    sha2,
    size,
    substring,
    xxhash64,
)

from laneledger.functions.csv_cells import all_cells_null
from laneledger.operators.joins import broadcast_if_small, with_counts
from laneledger.operators.numbering import number_rows
from laneledger.sources.csv_lines import CsvLines, is_billing_file, lines_from_table
from laneledger.sources.extract import (
    parse_file_layouts,
    is_overlong,
    parse_record_cells,
)
from laneledger.sources.tables import read_table
from laneledger.workspace import materialize


def billing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skipped files, duplicate files, header changes and malformed records."""
    return audit_files(read_table(spark, data_dir, "billing_lines"))


def audit_files(billing_lines: DataFrame) -> DataFrame:
    """Return one audit row per file. Header and record quality stats are null for skipped files."""
    file_summaries = materialize(
        billing_lines.groupBy("file_name").agg(
            (count("*") - 1).alias("record_count"),
            bit_xor(xxhash64("line_text")).alias("unordered_hash"),
        )
    )
    is_read = is_billing_file(col("file_name")).alias("is_read")
    return (
        file_summaries.select("file_name", is_read, "record_count")
        .join(_copies(billing_lines, file_summaries), "file_name", "left")
        .join(_compute_file_stats(lines_from_table(billing_lines)), "file_name", "left")
    )


def _compute_file_stats(lines: CsvLines) -> DataFrame:
    header_stats = parse_file_layouts(lines.headers).select(
        "file_name",
        col("width").alias("header_cells"),
        size(F.filter("positions", lambda position: position < 0)).alias(
            "missing_headers"
        ),
    )
    is_blank = all_cells_null(col("cells"))
    record_stats = (
        parse_record_cells(lines)
        .groupBy("file_name")
        .agg(
            count_if(is_overlong()).alias("long_records"),
            count_if(is_blank & ~is_overlong()).alias("blank_records"),
            count_if(~is_blank & (size("cells") < col("width"))).alias("short_records"),
        )
    )
    return with_counts(header_stats, record_stats, ["file_name"])


def _copies(billing_lines: DataFrame, file_summaries: DataFrame) -> DataFrame:
    """Map each duplicate file to the first file, by name, with identical content.

    Candidates are files that share a record count and a cheap order-independent hash with
    another file. An order-sensitive 256-bit fingerprint is computed only for those candidates.
    """
    match_keys = ["record_count", "unordered_hash"]
    duplicate_keys = (
        file_summaries.groupBy(*match_keys).count().filter(col("count") > 1)
    )
    candidates = broadcast_if_small(
        file_summaries.join(duplicate_keys, match_keys, "left_semi"),
        bounded_by=[file_summaries],
    )
    digests = billing_lines.join(candidates, "file_name", "left_semi").select(
        "file_name", "line_no", sha2("line_text", 256).alias("digest")
    )
    fingerprints = (
        number_rows(digests, ["file_name"], ["line_no"], "position")
        .withColumn("placed", sha2(concat_ws(":", "position", "digest"), 256))
        .groupBy("file_name")
        .agg(_combine_digests(col("placed")).alias("fingerprint"))
    )
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("file_name").alias("copy_of")
    )
    joined = fingerprints.join(originals, "fingerprint").drop("fingerprint")
    return joined.filter(col("file_name") != col("copy_of"))


def _combine_digests(digest: Column) -> Column:
    words = (conv(substring(digest, start, 8), 16, 10) for start in range(1, 64, 8))
    return array(*(bit_xor(word.cast("bigint")) for word in words))
