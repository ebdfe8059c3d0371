"""Tests for the finance export files, read back without Spark."""

import csv
from collections import Counter

import pytest

from laneledger import BillingPolicy, jobs
from laneledger.errors import OutputError, UnpricedParcelsError
from laneledger.functions.tiers import RATE_COLUMNS, THRESHOLD_COLUMNS
from laneledger.sources.layout import EXTRACT_COLUMNS, EXTRACT_HEADERS
from laneledger.specs import expand_placeholders
from tests.support import worked_example as example
from tests.support.comparing import assert_matches_sql, collect_sorted_rows
from tests.support.tables import read_rows, write_files

TOTALS_COLUMNS = (
    "bucket",
    "row_count",
    "surcharged_rows",
    "base_total",
    "return_total",
)
TOTALS_SQL = expand_placeholders(
    "WITH priced AS {{priced_rows}} SELECT * FROM {{bucket_totals}}"
)


def read_files(folder):
    files = {}
    for path in sorted(folder.rglob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            files[path] = list(csv.DictReader(file))
    return files


def test_control_totals_match_priced_rows(spark, any_dir):
    totals_df = jobs.export_billing(spark, any_dir)
    assert (
        assert_matches_sql(totals_df.select(*TOTALS_COLUMNS), any_dir, TOTALS_SQL) == 14
    )


def test_worked_example_has_expected_buckets_and_layout(spark, example_dir, tmp_path):
    totals_df = jobs.export_billing(spark, example_dir, str(tmp_path))
    assert (
        collect_sorted_rows(totals_df.filter("row_count > 0"), *TOTALS_COLUMNS)
        == example.EXPECTED_BUCKET_TOTALS
    )

    (bali_rows,) = read_files(tmp_path / "export" / "bucket=Bali").values()
    assert [row["row_id"] for row in bali_rows] == ["8", "6", "7"]
    assert set(bali_rows[0]) >= {
        *EXTRACT_COLUMNS,
        *RATE_COLUMNS,
        *THRESHOLD_COLUMNS,
        "tier_label",
    }
    expected = {
        "customer_name": ' Ann "Q",\nc/o Bo ',
        "lane_key": "JakartaDenpasar",
        "volume_region_x": "Bali",
        "volume_region_y": "Bali",
        "rate_0": "20,001",
        "rate_used": "20001",
        "base_charge": "",
    }
    assert {name: bali_rows[2][name] for name in expected} == expected


def test_row_capped_files_are_sorted_and_preserve_text(spark, awkward_dir, tmp_path):
    totals_df = jobs.write_row_capped(
        spark, awkward_dir, str(tmp_path), rows_per_file=40
    )
    assert_matches_sql(totals_df.select(*TOTALS_COLUMNS), awkward_dir, TOTALS_SQL)
    shipments = read_rows(awkward_dir, "shipments")
    customer_names = {row["row_id"]: row["customer_name"] or "" for row in shipments}
    file_row_counts = {}
    for path, rows in read_files(tmp_path / "export").items():
        file_row_counts.setdefault(path.parent.name.removeprefix("bucket="), []).append(
            len(rows)
        )
        sort_keys = [
            (
                (row["status"], row["intra_flag"]) != ("Returned to Sender", "No"),
                int(row["row_id"]),
            )
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert all(
            row["customer_name"] == customer_names[int(row["row_id"])] for row in rows
        )
    assert max(map(max, file_row_counts.values())) == 40
    reported = collect_sorted_rows(
        totals_df.filter("row_count > 0"), "bucket", "file_count", "largest_file_rows"
    )
    assert reported == sorted(
        (bucket, len(counts), max(counts)) for bucket, counts in file_row_counts.items()
    )


def test_rerun_removes_stale_buckets(
    spark, awkward_dir, example_dir, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    jobs.export_billing(spark, awkward_dir, str(tmp_path))
    jobs.export_billing(spark, example_dir, str(tmp_path))
    assert sum(map(len, read_files(tmp_path / "export").values())) == 10


def test_strict_export_writes_nothing_when_parcels_are_unpriced(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(UnpricedParcelsError):
        jobs.export_billing(
            spark, awkward_dir, str(tmp_path), policy=BillingPolicy(strict=True)
        )
    assert not list(tmp_path.iterdir())


def test_tier_report_is_overwritten_and_sorted_by_region(
    spark, awkward_dir, example_dir, tmp_path
):
    jobs.region_tiers(spark, awkward_dir, str(tmp_path))
    jobs.region_tiers(spark, example_dir, str(tmp_path))
    report = [
        row for rows in read_files(tmp_path / "tier_report").values() for row in rows
    ]
    regions = [region for region, _, _ in example.EXPECTED_TIERS]
    assert [row["volume_region"] for row in report] == regions
    assert [
        row[0] for row in jobs.sort_tier_report(spark, example_dir).collect()
    ] == regions


def test_chunks_are_full_except_last_in_each_bucket(spark, example_dir):
    chunks_df = jobs.assign_chunks(
        spark, example_dir, policy=BillingPolicy(rows_per_file=2)
    )
    assert Counter(name for (name,) in collect_sorted_rows(chunks_df, "file_name")) == {
        "Bali/Bali_1.csv": 2,
        "Bali/Bali_2.csv": 1,
        "West_Java/West_Java_1.csv": 2,
        "West_Java/West_Java_2.csv": 2,
        "West_Java/West_Java_3.csv": 1,
        "blank/blank_1.csv": 1,
        "unrouted/unrouted_1.csv": 1,
    }


def test_chunked_export_writes_one_file_per_chunk(
    spark, example_dir, tmp_path, many_tasks
):
    jobs.export_in_chunks(
        spark, example_dir, str(tmp_path), policy=BillingPolicy(rows_per_file=2)
    )
    files = read_files(tmp_path / "chunked_export" / "bucket=Bali")
    chunks = [
        (path.parent.name, [row["row_id"] for row in rows])
        for path, rows in files.items()
    ]
    assert chunks == [("chunk_no=1", ["8", "6"]), ("chunk_no=2", ["7"])]


def test_does_not_overwrite_folder_with_unmanaged_files(spark, example_dir, tmp_path):
    write_files(tmp_path / "export", {"notes.txt": ["keep me"]})
    with pytest.raises(OutputError, match="notes.txt"):
        jobs.export_billing(spark, example_dir, str(tmp_path))
    assert (tmp_path / "export" / "notes.txt").exists()


def test_export_uses_finance_headers_when_enabled(spark, example_dir, tmp_path):
    policy = BillingPolicy(finance_headings=True)
    totals_df = jobs.export_billing(spark, example_dir, str(tmp_path), policy=policy)
    assert (
        collect_sorted_rows(totals_df.filter("row_count > 0"), *TOTALS_COLUMNS)
        == example.EXPECTED_BUCKET_TOTALS
    )
    ((returned_row, *_),) = read_files(tmp_path / "export" / "bucket=Bali").values()
    assert list(returned_row)[4:39] == EXTRACT_HEADERS
    assert (returned_row["Set"], returned_row["weight_x_rate_rts"]) == (
        "Existing Rate",
        "75003.75000000",
    )
