"""Tests for streaming jobs with out-of-order rows, multiple batches and injected failures."""

from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random
from shutil import copy
from time import monotonic

import pyarrow.parquet as pq
import pytest

from laneledger import jobs
from laneledger.errors import InputError
from laneledger.sinks import versioned
from laneledger.sinks.versioned import VersionedStore
from laneledger.sources.tables import read_terms, stream_table
from laneledger.specs import expand_placeholders, load_sql_spec
from laneledger.streaming import disputes
from laneledger.streaming.billing_folder import (
    ingest_new_files,
    read_ingested_rows,
    start_folder_ingest,
)
from laneledger.streaming.tiers import start_tier_report
from laneledger.workspace import new_scratch_folder
from tests.support.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.support.stopping import stopped_at
from tests.support.tables import (
    make_arrow_table,
    group_lines_by_file,
    make_parcel,
    read_rows,
    make_shipments,
    write_files,
    write_tables,
)

REACHED_THRESHOLDS_SQL = expand_placeholders("""
    SELECT billing_month, volume_region, t.tier, min(threshold) AS threshold, parcel_count
    FROM {{stream_region_tiers}} JOIN {{region_thresholds}} t USING (volume_region)
    WHERE threshold BETWEEN 1 AND parcel_count
    GROUP BY billing_month, volume_region, t.tier, parcel_count
""")


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Run a job after each of three input batches, yielding its result and the landing directory.

    With ``inject_failures``, the second batch fails before its commit and the third
    fails after its commit. The job is rerun after each failure.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for lookup in ("region_map", "volume_tiers", "lane_rates"):
        copy(f"{awkward_dir}/{lookup}.parquet", landing_dir)

    def write_batch(batch_id):
        for table in ("shipments", "query_results"):
            rows = read_rows(awkward_dir, table)
            Random(1).shuffle(rows)
            table_dir = landing_dir / f"{table}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows[batch_id::3]),
                table_dir / f"{batch_id}.parquet",
            )

    def run_batches(job, inject_failures=True):
        run_job = partial(job, spark, str(landing_dir), str(tmp_path))
        for batch_id in range(3):
            write_batch(batch_id)
            if inject_failures and batch_id > 0:
                with stopped_at(versioned, "touch", after=batch_id == 2):
                    run_job()
            yield run_job(), str(landing_dir)

    return run_batches


@pytest.mark.parametrize(
    "name",
    ["stream_region_tiers", "stream_month_to_date_charges", "stream_weight_disputes"],
)
def test_cumulative_result_matches_sql_after_each_batch(replay, name):
    for result, landing_dir in replay(getattr(jobs, name)):
        assert assert_matches_sql(result, landing_dir, load_sql_spec(name)) > 0


def test_batch_replay_does_not_duplicate_provisional_charges(replay, tmp_path):
    commits_dir = tmp_path / "provisional_charges" / "_checkpoint" / "commits"
    for batch_id, (result, landing_dir) in enumerate(
        replay(jobs.stream_provisional_charges, inject_failures=False)
    ):
        assert_matches_sql(
            result, landing_dir, load_sql_spec("stream_provisional_charges")
        )
        # Delete the commit log entry so Spark treats the batch as incomplete and replays it.
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink()


def test_late_rows_are_counted_separately_and_written_to_side_table(
    spark, replay, awkward_dir, tmp_path
):
    for result, landing_dir in replay(jobs.stream_daily_destination_volume):
        assert_matches_sql(
            result, landing_dir, load_sql_spec("stream_daily_destination_volume")
        )
    late_row_ids = [
        (row["row_id"],)
        for row in read_rows(awkward_dir, "shipments")
        if row["created_at"]
        and row["received_at"] - row["created_at"] > timedelta(days=30)
    ]
    side_table = spark.read.parquet(str(tmp_path / "daily_volume" / "late" / "rows"))
    assert collect_sorted_rows(side_table, "row_id") == sorted(late_row_ids) != []


def test_alert_is_emitted_once_in_the_batch_that_reaches_its_threshold(replay):
    expected = {}
    for alerts, landing_dir in replay(jobs.stream_tier_alerts):
        for *alert_key, count in collect_sorted_rows(
            run_sql(landing_dir, REACHED_THRESHOLDS_SQL)
        ):
            expected.setdefault(tuple(alert_key), count)
        assert collect_sorted_rows(alerts) == sorted(
            (*alert, count) for alert, count in expected.items()
        )
    assert len(set(expected.values())) > 3


def test_deduplicates_statements_regardless_of_arrival_delay(replay):
    dedup_columns = ("tracking_id", "calculated_at", "status", "weight")
    for emitted_df, landing_dir in replay(jobs.stream_dedup_parcels):
        input_rows = read_rows(landing_dir, "shipments")
        statements_by_row_id = {
            row["row_id"]: tuple(map(row.get, dedup_columns)) for row in input_rows
        }
        output_rows = collect_sorted_rows(emitted_df)
        assert all(statements_by_row_id[row[-1]] == row[:-1] for row in output_rows)
        assert len({row[-1] for row in output_rows}) == len(output_rows)
        assert Counter(row[:-1] for row in output_rows) == {
            statement: count if statement[0] is None else 1
            for statement, count in Counter(statements_by_row_id.values()).items()
        }


@pytest.mark.parametrize("name", ["stream_tier_alerts", "stream_dedup_parcels"])
def test_empty_stream_returns_empty_result(spark, name, empty_dir):
    assert getattr(jobs, name)(spark, empty_dir).isEmpty()


def test_stream_table_rejects_path_with_glob_characters(spark):
    with pytest.raises(InputError, match="twice"):
        stream_table(spark, "tables [May]", "shipments")


def test_stream_with_trigger_interval_stays_active(spark, example_dir, tmp_path):
    shipments = stream_table(spark, example_dir, "shipments")
    terms = read_terms(spark, example_dir)
    query = start_tier_report(shipments, terms, str(tmp_path), interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert (
            VersionedStore(spark, str(tmp_path))
            .snapshot("tier_report", "tier int")
            .count()
            == 4
        )
    finally:
        query.stop()


def test_each_billing_file_is_appended_exactly_once(spark, awkward_dir, tmp_path):
    files = list(group_lines_by_file(read_rows(awkward_dir, "billing_lines")).items())
    input_dir = tmp_path / "watched [May]"
    run_ingest = partial(
        ingest_new_files, spark, str(input_dir), str(tmp_path), files_per_batch=4
    )

    nested_files = dict.fromkeys(
        ["folder.csv/part.csv", "day=1/b.csv"], ["Tracking ID", "T1"]
    )
    write_files(input_dir, {"empty.csv": [], **nested_files})
    assert run_ingest().isEmpty()
    for new_files, fail_after_commit in ((files[:3], False), (files[3:], True)):
        write_files(input_dir, dict(new_files))
        with stopped_at(versioned, "touch", after=fail_after_commit):
            run_ingest()
        run_ingest()

    output_dir = str(tmp_path / "arrived_files")
    ingested_df = read_ingested_rows(spark, output_dir).drop("other_columns")
    assert_matches_sql(ingested_df, awkward_dir, load_sql_spec("accepted_records"))
    quarantine_df = VersionedStore(spark, output_dir).log(
        "quarantined_records", "line_text string"
    )
    extra_cells_sql = expand_placeholders(
        "SELECT line_text FROM {{billing_records}} WHERE len(cells) > len(header)"
    )
    assert (
        assert_matches_sql(quarantine_df.drop("version"), awkward_dir, extra_cells_sql)
        > 0
    )


def test_running_stream_ingests_hidden_file_and_cleans_up_scratch_dirs(spark, tmp_path):
    scratch_root = Path(new_scratch_folder(spark)).parent
    entries_before = set(scratch_root.iterdir())
    lines = ["Tracking ID", "T1"]
    output_dir = str(tmp_path / "out")
    input_dir = write_files(tmp_path / "in", {"a.csv": lines, "b.csv": lines})
    query = start_folder_ingest(
        spark, input_dir, output_dir, files_per_batch=1, interval="0 seconds"
    )
    try:
        write_files(tmp_path / "in", {".c.csv": lines})
        deadline = monotonic() + 120
        while (
            VersionedStore(spark, output_dir).next_version() < 3
            and monotonic() < deadline
        ):
            query.awaitTermination(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_ingested_rows(spark, output_dir).count() == 3
    assert set(scratch_root.iterdir()) == entries_before


def test_small_batch_is_compared_only_to_history_with_matching_ids(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "in")
    table_dir = tmp_path / "billed" / "shipments.parquet"
    rows = make_shipments(
        *(make_parcel(f"T{index % 500}", "1", "Bogor") for index in range(501))
    )
    original_contested = disputes._contested
    compared_row_counts = []

    def contested_spy(billed_df, records):
        compared_row_counts.append(billed_df.count())
        return original_contested(billed_df, records)

    monkeypatch.setattr(disputes, "_contested", contested_spy)
    table_dir.mkdir(parents=True)
    for index, batch in enumerate([rows[:500], rows[500:]]):
        pq.write_table(
            make_arrow_table("shipments", batch), table_dir / f"{index}.parquet"
        )
        billed_df = stream_table(spark, str(table_dir.parent), "shipments")
        query_results = stream_table(spark, data_dir, "query_results")
        disputes.start_disputes(
            billed_df, query_results, str(tmp_path / "out")
        ).awaitTermination()
    assert compared_row_counts == [500, 0, 1, 1]
