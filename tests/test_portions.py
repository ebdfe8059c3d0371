"""Test that exports avoid shuffling wide rows and limit each sort to what fits in task memory."""

import pytest
from pyspark.sql.functions import spark_partition_id

from laneledger import BillingPolicy, jobs
from laneledger.operators.portions import SORT_LIMIT_KEY, in_portions
from laneledger.plans.billing import export
from laneledger.plans.stages import routing
from tests.support import worked_example as example
from tests.support.comparing import collect_sorted_rows


def max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.fixture
def sort_sizes(monkeypatch, configure):
    """Set the sort limit to two rows and record the largest partition size of each export."""
    configure({SORT_LIMIT_KEY: "2"})
    sizes, original_write = [], export.write_folders

    def spy_write_folders(rows, *args, **kwargs):
        sizes.append(max_partition_size(rows))
        return original_write(rows, *args, **kwargs)

    monkeypatch.setattr(export, "write_folders", spy_write_folders)
    return sizes


def test_unsplittable_input_is_repartitioned_within_sort_limit(spark, configure):
    configure({SORT_LIMIT_KEY: "100", "spark.sql.files.maxPartitionBytes": "64m"})
    df = spark.range(1000, numPartitions=1).selectExpr(
        "IF(id < 9, '01', 'a/b') AS bucket", "id"
    )
    with in_portions(df, ["bucket"], rows_per_file=30) as partitioned:
        assert max_partition_size(partitioned) == 90
        assert collect_sorted_rows(partitioned) == collect_sorted_rows(df)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"


def test_export_with_sort_limit_preserves_totals(spark, example_dir, sort_sizes):
    totals = jobs.export_billing(
        spark, example_dir, policy=BillingPolicy(rows_per_file=2)
    )
    non_empty = totals.filter("row_count > 0").drop("file_count", "largest_file_rows")
    assert collect_sorted_rows(non_empty) == example.EXPECTED_BUCKET_TOTALS
    assert sort_sizes == [2]


def test_regional_export_with_sort_limit_preserves_rows(
    spark, example_dir, sort_sizes, monkeypatch
):
    monkeypatch.setattr(routing, "STANDARD_POLICY", BillingPolicy(rows_per_file=2))
    written = jobs.write_by_region(spark, example_dir)
    expected = collect_sorted_rows(
        jobs.bucket_label(spark, example_dir), "bucket", "row_id"
    )
    assert collect_sorted_rows(written, "bucket", "row_id") == expected
    assert sort_sizes == [2]


def test_partitions_fill_files_to_row_cap(spark, example_dir, sort_sizes):
    totals = jobs.write_row_capped(spark, example_dir, rows_per_file=3)
    bucket_stats = totals.filter("bucket = 'West_Java'")
    assert collect_sorted_rows(
        bucket_stats, "row_count", "file_count", "largest_file_rows"
    ) == [(5, 2, 3)]
    assert sort_sizes == [3]


@pytest.fixture
def room_for_three_rows(monkeypatch, configure, sort_sizes):
    """Limit task memory to three rows while the configured sort limit allows 1,000."""
    configure({SORT_LIMIT_KEY: "1000"})
    # NOTE: These patch targets must name task_memory and _LEAST_PORTION.
    for name, value in {"task_memory": lambda spark: 5000, "_LEAST_PORTION": 1}.items():
        monkeypatch.setattr(f"laneledger.operators.portions.{name}", value)


def test_sort_size_is_limited_to_full_files_that_fit_in_memory(
    spark, example_dir, sort_sizes, room_for_three_rows
):
    totals = jobs.write_row_capped(spark, example_dir, rows_per_file=2)
    bucket_stats = totals.filter("bucket = 'West_Java'")
    assert collect_sorted_rows(
        bucket_stats, "row_count", "file_count", "largest_file_rows"
    ) == [(5, 3, 2)]
    assert sort_sizes == [2]


def test_writes_smaller_files_when_full_file_exceeds_memory(
    spark, example_dir, sort_sizes, room_for_three_rows
):
    totals = jobs.export_billing(spark, example_dir)
    non_empty = totals.filter("row_count > 0").drop("file_count", "largest_file_rows")
    assert collect_sorted_rows(non_empty) == example.EXPECTED_BUCKET_TOTALS
    assert sort_sizes == [3]


@pytest.fixture
def shuffled_columns(monkeypatch):
    """Record the columns included in the row-numbering shuffle."""
    columns = set()
    original_number_rows = export.number_rows

    def spy_number_rows(rows, *args):
        columns.update(rows.columns)
        return original_number_rows(rows, *args)

    monkeypatch.setattr(export, "number_rows", spy_number_rows)
    return columns


def test_chunks_are_complete_when_sort_keys_tie_across_boundaries(spark, many_tasks):
    df = spark.range(120, numPartitions=3).selectExpr(
        "id",
        "IF(id % 4 = 0, 'Bali', 'Nusa') AS bucket",
        "IF(id % 5 = 0, 'Returned to Sender', NULL) AS status",
        "'No' AS intra_flag",
        "nullif(id * 5 % 7, 3) AS row_id",
        "nullif(id % 3 % 2, 1) AS rate_used",
    )
    policy = BillingPolicy(rows_per_file=4)
    sort_keys = ["row_id", "rate_used"]
    expected = export.assign_chunk_numbers(df, policy, carry=sort_keys)
    with export.whole_chunks(
        df, export.compute_chunk_boundaries(df, policy), policy
    ) as chunks:
        assert collect_sorted_rows(chunks, *expected.columns) == collect_sorted_rows(
            expected
        )
        assert collect_sorted_rows(chunks, "id") == collect_sorted_rows(df, "id")
    assert not spark.sql("SHOW TABLES LIKE 'laneledger_*'").collect()


def test_chunked_export_shuffles_only_sort_keys(spark, example_dir, shuffled_columns):
    jobs.export_in_chunks(spark, example_dir)
    assert shuffled_columns == {"bucket", "surcharged", "row_id", "rate_used"}


def test_finance_delivery_shuffles_only_sort_keys(spark, example_dir, shuffled_columns):
    jobs.deliver_finance_files(spark, example_dir)
    assert shuffled_columns == {"bucket", "surcharged", "row_id", "rate_used"}
