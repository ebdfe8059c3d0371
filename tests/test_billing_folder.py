"""Tests for ingesting CSV folders from disk. The malformed files are synthetic test data."""

import re
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from laneledger import jobs
from laneledger.errors import InputError
from laneledger.plans.intake.archive import archive_folder
from laneledger.plans.intake.billing_folder import ingest_folder
from laneledger.sources.csv_lines import read_csv_folder
from laneledger.sources.extract import accepted_records, align_records
from laneledger.sources.layout import EXTRACT_COLUMNS
from laneledger.sources.tables import read_billing_files
from laneledger.specs import load_sql_spec
from laneledger.streaming.billing_folder import ingest_new_files, read_ingested_rows
from tests.support.comparing import assert_matches_sql, collect_sorted_rows
from tests.support.tables import (
    group_lines_by_file,
    read_rows,
    write_files,
    write_tables,
)

HEADER = "Tracking ID,Billing Weight,Customer Name"
EDGE_CASE_FILE_NAMES = [".b.csv", "_c.csv", "may 10:08.csv", "100% [a+b]#?.csv"]

EDGE_CASE_RECORDS = [
    '"a header\nof two lines",b',
    "plain,1",
    '"x\n\n,""\ny",2',
    "",
    '5" box,"opens\ncloses","opens again\n""",3',
    '"' + 40 * "a cell longer than a split\n" + '",4',
    '"🌸\r\n店",5',
]


def enumerate_file_lines(files):
    return [
        (name, line_no, text)
        for name, lines in sorted(files.items())
        for line_no, text in enumerate(lines, start=1)
    ]


def read_all(spark, folder):
    lines = read_csv_folder(spark, folder)
    return lines.headers.unionByName(lines.records)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_ingested_records_match_sql_spec(spark, tmp_path, request, tables):
    data_dir = request.getfixturevalue(tables)
    folder = write_files(
        tmp_path / "in", group_lines_by_file(read_rows(data_dir, "billing_lines"))
    )
    df = ingest_folder(spark, folder, str(tmp_path / "out"))
    accepted_df = df.select("file_name", "line_no", *EXTRACT_COLUMNS)
    assert (
        assert_matches_sql(accepted_df, data_dir, load_sql_spec("accepted_records")) > 0
    )


@pytest.mark.parametrize(("split_bytes", "repeats"), [(7, 1), (131, 4), (10**6, 4)])
def test_records_stay_intact_across_split_boundaries(
    spark, tmp_path, configure, split_bytes, repeats
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.maxPartitionNum": "16",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    files = {
        "a.csv": repeats * EDGE_CASE_RECORDS,
        "b.csv": repeats * EDGE_CASE_RECORDS[1:],
    }
    assert collect_sorted_rows(
        read_all(spark, write_files(tmp_path, files))
    ) == enumerate_file_lines(files)


def test_large_file_is_split_across_partitions(spark, tmp_path, configure, many_tasks):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.shuffle.partitions": "200",
        }
    )
    folder = write_files(tmp_path, {"a.csv": [HEADER, *1_000 * ['T,1,"a\nb"']]})
    records_df = read_csv_folder(spark, folder).records
    counts_df = (
        records_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in counts_df.collect()) < 150


def test_strips_crlf_line_endings(spark, tmp_path):
    files = {"a.csv": EDGE_CASE_RECORDS}
    assert collect_sorted_rows(
        read_all(spark, write_files(tmp_path, files, "\r\n"))
    ) == enumerate_file_lines(files)


def test_aligns_by_header_and_preserves_extra_columns(spark, tmp_path):
    files = {
        "a.csv": [HEADER, "00123,1.5,NA", "", ",,", "short"],
        "b.csv": ["Note,Billing Weight,Tracking ID,note", "hello,2 kg,T2,again"],
    }
    df = ingest_folder(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert collect_sorted_rows(df, "tracking_id", "weight", "other_columns") == [
        ("00123", Decimal("1.5"), []),
        ("T2", None, [("Note", "hello"), ("note", "again")]),
        ("short", None, []),
    ]
    assert df.columns == ["file_name", "line_no", *EXTRACT_COLUMNS, "other_columns"]


def test_keeps_record_with_value_only_in_dropped_column(spark, tmp_path):
    files = {"a.csv": [36 * "x," + "Tracking ID", 36 * "," + "T1"]}
    df = ingest_folder(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert collect_sorted_rows(df, "line_no", "tracking_id") == [(2, None)]


def test_quarantines_malformed_records_with_file_and_line_number(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"a.csv": [HEADER, "T1,1,A", "T2,1,B,", 'T3,1,"cut off']}
    )
    (tmp_path / "in" / "b.csv").write_bytes(
        HEADER.encode() + b"\nT4,1,\xff\nT5,1,no line end"
    )
    (tmp_path / "in" / "empty.csv").touch()
    df = ingest_folder(spark, folder, str(tmp_path / "out"))
    assert collect_sorted_rows(df, "tracking_id") == [("T1",), ("T5",)]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantined_records"))
    assert collect_sorted_rows(quarantine_df, "file_name", "line_no", "verdict") == [
        ("a.csv", 3, "overlong"),
        ("a.csv", 4, "unreadable"),
        ("b.csv", 2, "unreadable"),
    ]


@pytest.mark.parametrize(
    "names", [[], ["a.txt", "a.csv.tmp", "old/a.csv", "b.csv/inside.csv"]]
)
def test_rejects_folder_without_csv_files(spark, tmp_path, names):
    with pytest.raises(InputError, match="no CSV file"):
        read_csv_folder(
            spark, write_files(tmp_path / "in", dict.fromkeys(names, [HEADER]))
        )


def test_batch_stream_and_archive_match_on_special_file_names_and_unclosed_quote(
    spark, tmp_path
):
    valid_lines = [f"T{i},1,A" for i in range(1_000)]
    files = {name: [HEADER, "T,2,B"] for name in EDGE_CASE_FILE_NAMES}
    files["stray.csv"] = [HEADER, 'B,"open,1', *valid_lines]
    folder = write_files(tmp_path / "in + out", files)
    archive_dir = str(tmp_path / "archive")
    batch_df = ingest_folder(spark, folder, str(tmp_path / "batch"))
    ingest_new_files(spark, folder, str(tmp_path / "stream"), files_per_batch=3)
    streamed_df = read_ingested_rows(spark, str(tmp_path / "stream" / "arrived_files"))
    archive_folder(spark, folder, archive_dir)
    archived_df = accepted_records(
        align_records(read_billing_files(spark, archive_dir))
    )
    expected = [(name, 2) for name in EDGE_CASE_FILE_NAMES] + [
        ("stray.csv", n) for n in range(3, 1_003)
    ]
    for df in (batch_df, streamed_df, archived_df):
        assert collect_sorted_rows(df, "file_name", "line_no") == sorted(expected)


def parse_records_sequentially(text):
    cell_pattern = r'(?:"(?:[^"]|"")*+"|(?!")[^,\n]*?)'
    record_pattern = re.compile(rf"{cell_pattern}(?:,{cell_pattern})*?(?=\r?\n)")
    offset = 0
    while offset < len(text):
        match = record_pattern.match(text, offset + text.startswith("\ufeff", offset))
        end = text.index("\n", match.end() if match else offset)
        yield text[offset:end].removesuffix("\r"), bool(match)
        offset = end + 1


@pytest.mark.parametrize("split_bytes", [23, 10**6])
def test_archive_matches_sequential_parser_on_random_quoting(
    spark, tmp_path, configure, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.maxPartitionNum": "16",
        }
    )
    rng = Random(0)
    tokens = ['"', ',"', '",', '""', "a", "é", ",", "\n", "\n", "a\nb\n", "\r\n"]
    text_by_file = {
        f"in/{i}.txt": "\ufeff" * (i % 2) + "".join(rng.choices(tokens, k=4 * i))
        for i in range(30)
    }
    folder = write_files(
        tmp_path / "all", {name: [text] for name, text in text_by_file.items()}
    )
    archived_df = archive_folder(spark, folder, str(tmp_path / "out")).drop(
        "received_at"
    )
    assert collect_sorted_rows(archived_df) == [
        (name, line_no, *record)
        for name, text in sorted(text_by_file.items())
        for line_no, record in enumerate(
            parse_records_sequentially(text + "\n"), start=1
        )
    ]


def test_archive_ingests_only_new_and_changed_files(spark, tmp_path):
    files = {
        name: [HEADER, "T1,1,A", "T2,1,B"]
        for name in ("same.csv", "cut.csv", "emptied.csv")
    }
    folder = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    arrivals = [
        {"file_name": "same.csv", "received_at": datetime(2025, 5, day)}
        for day in (9, 2)
    ]
    log_dir = write_tables(tmp_path / "log", billing_file_arrivals=arrivals)
    archive_folder(
        spark,
        folder,
        str(output_dir),
        arrival_log=f"{log_dir}/billing_file_arrivals.parquet",
    )
    initial_part_files = set(
        (output_dir / "billing_lines.parquet").rglob("part-*.parquet")
    )

    changes = {
        "cut.csv": [HEADER, "T3,1,C"],
        "emptied.csv": [],
        "_old/new.txt": ["note"],
    }
    archived_df = archive_folder(
        spark, write_files(tmp_path / "in", changes), str(output_dir)
    )
    assert collect_sorted_rows(
        archived_df, "file_name", "line_no", "line_text"
    ) == enumerate_file_lines(files | changes)
    assert len(initial_part_files & set(output_dir.rglob("part-*.parquet"))) == 1
    received_at = dict(collect_sorted_rows(archived_df, "file_name", "received_at"))
    assert (received_at["same.csv"], received_at["cut.csv"]) == (
        datetime(2025, 5, 2),
        datetime(2025, 6, 30),
    )
    audit_df = jobs.billing_file_audit(spark, str(output_dir))
    assert collect_sorted_rows(audit_df, "file_name", "is_read", "record_count") == [
        ("_old/new.txt", False, 0),
        ("cut.csv", True, 1),
        ("same.csv", True, 2),
    ]
    assert (
        jobs.load_billing_month(
            spark, str(output_dir), str(output_dir), month="2025-05"
        ).count()
        == 3
    )
    assert jobs.merge_billing_folder(spark, str(output_dir)).count() == 3
