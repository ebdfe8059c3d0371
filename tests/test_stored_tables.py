"""Tests for stored tables under reruns, interrupted writes and out-of-order data."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from laneledger import jobs
from laneledger.errors import InputError, OutputError
from laneledger.operators.months import list_billing_months
from laneledger.plans.history import backfill, late_files, parcels, rates
from laneledger.sinks import versioned
from laneledger.sinks.tables import write_table
from laneledger.sinks.versioned import VersionedStore
from laneledger.sources.tables import read_shipments, read_table, read_terms
from laneledger.specs import load_sql_spec
from tests.support import worked_example as example
from tests.support.comparing import assert_matches_sql, collect_sorted_rows
from tests.support.stopping import stopped_at
from tests.support.tables import (
    APRIL,
    JANUARY,
    make_dataframe,
    read_rows,
    write_files,
    write_tables,
)

MAY_RECORD = "T1,Denpasar,2025-05-02 00:00:00"


def list_data_files(folder):
    return set(folder.rglob("part-*.parquet"))


def test_store_step_commits_atomically(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))

    def write_number(number):
        with store.step() as step:
            step.write("numbers", spark.range(number, number + 1))

    def read_snapshot_and_log():
        return [
            collect_sorted_rows(read("numbers", "id bigint"), "id")
            for read in (store.snapshot, store.log)
        ]

    assert read_snapshot_and_log() == [[], []]
    write_number(1)
    with stopped_at(versioned, "touch"):
        write_number(2)
    assert read_snapshot_and_log() == [[(1,)], [(1,)]]
    write_number(3)
    assert read_snapshot_and_log() == [[(3,)], [(1,), (3,)]]


def test_resumed_backfill_skips_completed_months(spark, awkward_dir, tmp_path):
    shipments = read_shipments(spark, awkward_dir)
    terms = read_terms(spark, awkward_dir)
    output_dir = tmp_path / "monthly_billing"
    with stopped_at(backfill, "replace_months", call=2, after=True):
        backfill.backfill(shipments, terms, str(output_dir), months_per_pass=1)
    first_partition = (
        output_dir / "priced" / f"billing_month={list_billing_months(shipments)[0]}"
    )
    completed_files = list_data_files(first_partition)

    totals = jobs.backfill_monthly_billing(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(totals, awkward_dir, load_sql_spec("backfill_monthly_billing"))
    assert list_data_files(first_partition) == completed_files != set()

    rerun_totals = jobs.backfill_monthly_billing(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        rerun_totals, awkward_dir, load_sql_spec("backfill_monthly_billing")
    )
    assert list_data_files(first_partition).isdisjoint(completed_files)


def test_month_rerun_overwrites_only_its_partition(spark, awkward_dir, tmp_path):
    shipments = read_shipments(spark, awkward_dir)
    terms = read_terms(spark, awkward_dir)
    backfill.backfill(shipments, terms, str(tmp_path))
    files_before = list_data_files(tmp_path)

    unmapped_df = shipments.withColumn("dest", lit("Nowhere"))
    stored_df = backfill.replace_months(unmapped_df, terms, str(tmp_path), [JANUARY])
    replaced_partitions = {
        path.parent.name for path in files_before - list_data_files(tmp_path)
    }
    assert replaced_partitions == {f"billing_month={JANUARY}"}
    is_january = col("billing_month") == JANUARY
    january_ids = collect_sorted_rows(shipments.filter(is_january), "row_id")
    assert collect_sorted_rows(stored_df.filter(is_january), "row_id") == january_ids
    report = spark.read.parquet(str(tmp_path / "tier_report"))
    assert collect_sorted_rows(report.filter(is_january), "volume_region") == [(None,)]


def test_late_file_adjustments_are_recorded_once_after_failure(
    spark, awkward_dir, tmp_path
):
    with stopped_at(versioned, "touch", call=2):
        jobs.reprice_after_late_files(spark, awkward_dir, str(tmp_path))
    adjustments = jobs.reprice_after_late_files(spark, awkward_dir, str(tmp_path))
    assert jobs.reprice_after_late_files(spark, awkward_dir, str(tmp_path)).isEmpty()
    adjustment_log = VersionedStore(spark, str(tmp_path / "ledger")).log(
        "adjustments", adjustments.schema
    )
    assert_matches_sql(
        adjustment_log.drop("version"),
        awkward_dir,
        load_sql_spec("reprice_after_late_files"),
    )


def test_month_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    shipments = read_shipments(spark, awkward_dir)
    store = VersionedStore(spark, str(tmp_path))
    months = list_billing_months(shipments)
    parcels.upsert_month(store, shipments, months[-1])
    rows_before = collect_sorted_rows(parcels.read_current_statements(store))
    with stopped_at(versioned, "touch"):
        parcels.upsert_month(store, shipments, JANUARY)
    assert collect_sorted_rows(parcels.read_current_statements(store)) == rows_before

    for month in reversed(months):
        parcels.upsert_month(store, shipments, month)
    final_df = parcels.read_current_statements(store)
    assert_matches_sql(
        final_df, awkward_dir, load_sql_spec("upsert_recalculated_parcels")
    )
    untracked_df = store.latest_months("untracked", shipments.schema)
    columns = (
        "row_id",
        "source_file",
        "billing_month",
        "status",
        "weight",
        "calculated_at",
    )
    expected_df = shipments.filter("tracking_id IS NULL")
    assert collect_sorted_rows(untracked_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )


def test_billing_folder_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        jobs.merge_billing_folder(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert collect_sorted_rows(second_df.drop("outcome")) == collect_sorted_rows(
        first_df.drop("outcome")
    )
    assert set(collect_sorted_rows(second_df, "outcome")) == {
        ("stale",),
        ("untouched",),
    }
    history = VersionedStore(spark, str(tmp_path / "parcel_history"))
    assert set(
        collect_sorted_rows(history.snapshot("untracked", "tracking_id string"))
    ) == {(None,)}


def test_repeated_rate_sheet_merge_reports_all_lanes_unchanged(
    spark, awkward_dir, tmp_path
):
    first_df, second_df = (
        jobs.merge_rate_sheet(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    remaining_df = first_df.filter("outcome <> 'deleted'").withColumn(
        "outcome", lit("unchanged")
    )
    assert collect_sorted_rows(second_df) == collect_sorted_rows(
        remaining_df.withColumn("old_rows", col("new_rows"))
    )


def test_merge_edits_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    edits = sorted(
        read_rows(awkward_dir, "lane_rate_edits"), key=lambda edit: edit["effective_at"]
    )
    store = VersionedStore(spark, str(tmp_path))
    rates.init_rates(store, read_table(spark, awkward_dir, "lane_rates"))
    for batch in (edits[50:], edits[25:50], edits[:25], edits[25:50]):
        rates.merge_edits(store, make_dataframe(spark, "lane_rate_edits", batch))

    assert_matches_sql(
        rates.read_current_rates(store),
        awkward_dir,
        load_sql_spec("apply_lane_rate_edits"),
    )
    assert set(
        collect_sorted_rows(store.log("ignored_edits", "edit_id bigint"), "edit_id")
    ) == {
        (edit["edit_id"],)
        for edit in edits
        if None in (edit["origin"], edit["dest"]) or edit["edit_type"] == "SET"
    }


def test_invoices_replace_only_their_own_months(
    spark, awkward_dir, example_dir, tmp_path
):
    is_january = col("billing_month") == JANUARY
    other_month_rows = collect_sorted_rows(
        jobs.shipper_invoices(spark, awkward_dir, str(tmp_path)).filter(~is_january)
    )
    stored_df = jobs.shipper_invoices(spark, example_dir, str(tmp_path))
    assert collect_sorted_rows(stored_df.filter(~is_january)) == other_month_rows
    assert collect_sorted_rows(
        stored_df.filter(is_january), "parcels", "amount_due"
    ) == [(10, 779004.75)]


@pytest.mark.parametrize("tables", ["awkward_dir", "example_dir"])
def test_every_row_is_either_clean_or_quarantined(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    violations = jobs.validate_shipments(spark, data_dir, str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "validated_shipments" / name))
        for name in ("clean", "quarantine")
    )
    combined_df = clean_df.union(quarantine_df.drop("broken_rules"))
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        read_shipments(spark, data_dir)
    )
    assert set(collect_sorted_rows(quarantine_df, "row_id")) == set(
        collect_sorted_rows(violations, "row_id")
    )


def test_downstream_jobs_can_read_loaded_month_and_workbook(
    spark, sample_dir, tmp_path
):
    jobs.load_region_map_sheet(spark, sample_dir, str(tmp_path))
    jobs.load_volume_tier_sheet(spark, sample_dir, str(tmp_path))
    jobs.load_lane_rate_sheet(spark, sample_dir, str(tmp_path))
    jobs.load_billing_month(spark, sample_dir, str(tmp_path))
    jobs.load_billing_month(spark, sample_dir, str(tmp_path), month="2025-05")
    totals = jobs.export_billing(spark, str(tmp_path)).drop(
        "file_count", "largest_file_rows"
    )
    assert_matches_sql(totals, sample_dir, load_sql_spec("raw_control_totals"))


def test_month_is_required_when_records_have_no_dates(spark, tmp_path):
    lines = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(["Tracking ID", "T1"], start=1)
    ]
    data_dir = write_tables(tmp_path, billing_lines=lines)
    with pytest.raises(InputError, match="month must be given"):
        jobs.load_billing_month(spark, data_dir)
    loaded_df = jobs.load_billing_month(spark, data_dir, month="2025-01")
    assert collect_sorted_rows(loaded_df, "row_id", "billing_month", "tracking_id") == [
        (1, JANUARY, "T1")
    ]


def write_single_file_inputs(folder, **tables):
    lines = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(
            ["Tracking ID,L2 Name,Create Time", *2 * [MAY_RECORD]], 1
        )
    ]
    return write_tables(folder, billing_lines=lines, **tables)


@pytest.mark.parametrize("divided_by", [[], ["billing_month"]])
def test_incremental_loads_preserve_earlier_months_and_assign_unique_row_ids(
    spark, tmp_path, divided_by
):
    data_dir = write_single_file_inputs(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_table(
        example.make_parcels_df(spark), f"{output_dir}/shipments.parquet", divided_by
    )
    for month in ("2025-05", "2025-06"):
        jobs.load_billing_month(spark, data_dir, output_dir, month=month)
    expected_months = 10 * [JANUARY] + 2 * [date(2025, 5, 1)] + 2 * [date(2025, 6, 1)]
    stored_df = read_shipments(spark, output_dir)
    assert collect_sorted_rows(stored_df, "row_id", "billing_month") == list(
        enumerate(expected_months, start=1)
    )


def test_rejects_load_that_would_hide_or_duplicate_rows(spark, tmp_path):
    data_dir = write_single_file_inputs(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_table(example.make_parcels_df(spark), f"{output_dir}/shipments.parquet")
    for table_dir in (data_dir, output_dir):
        with pytest.raises(OutputError):
            jobs.load_billing_month(spark, data_dir, table_dir, month="2025-01")


@pytest.mark.parametrize(("logged", "day"), [([], 2), ([7, 5], 5)])
def test_forecast_includes_loaded_rows_by_arrival_time(spark, tmp_path, logged, day):
    arrivals = [
        {"file_name": "a.csv", "received_at": datetime(2025, 5, day)} for day in logged
    ]
    loaded_df = jobs.load_billing_month(
        spark, write_single_file_inputs(tmp_path / "in", billing_file_arrivals=arrivals)
    )
    assert set(collect_sorted_rows(loaded_df, "received_at")) == {
        (datetime(2025, 5, day),)
    }
    tables = example.TABLES | {"shipments": loaded_df.toArrow().to_pylist()}
    forecast = jobs.forecast_month_end_volume(
        spark, write_tables(tmp_path / "out", **tables)
    )
    assert collect_sorted_rows(forecast, "volume_region", "seen_count") == [("Bali", 2)]


def test_upsert_writes_only_new_or_changed_months(spark, awkward_dir, tmp_path):
    shipments = read_shipments(spark, awkward_dir)
    store = VersionedStore(spark, str(tmp_path / "latest_statements"))
    parcels.upsert_month(store, shipments.filter("row_id % 2 = 0"), JANUARY)
    for _ in range(2):
        final_df = jobs.upsert_recalculated_parcels(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        final_df, awkward_dir, load_sql_spec("upsert_recalculated_parcels")
    )
    written_df = store.log(
        "statements", "tracking_id string, billing_month date"
    ).filter("version > 0")
    distinct_keys = shipments.select("tracking_id", "billing_month").dropna().distinct()
    assert collect_sorted_rows(written_df.drop("version")) == collect_sorted_rows(
        distinct_keys
    )
    superseded_dir = f"{store.folder}/statements/version=0"
    assert store.superseded_months("statements") == [
        f"{superseded_dir}/billing_month={JANUARY}"
    ]
    assert store.superseded_snapshots("statements")[0] == superseded_dir


def test_reprices_only_changed_months(spark, tmp_path):
    ledger = VersionedStore(spark, str(tmp_path))
    terms = example.terms(spark)
    january_df = example.make_parcels_df(spark)
    april_df = january_df.withColumns(
        {"billing_month": lit(APRIL), "row_id": col("row_id") + 10}
    )
    late_files.close_months(january_df.union(april_df), terms, ledger)

    # A fourth counted parcel moves West Java to tier 3, which lowers the unit rate by 500.
    late_row_values = {
        "row_id": lit(21),
        "received_at": lit("2025-02-04").cast("timestamp_ntz"),
    }
    updated_df = january_df.union(
        january_df.filter("row_id = 1").withColumns(late_row_values)
    ).union(april_df)
    credits = [(1, -500), (2, -500), (3, -1000), (4, -1000), (5, -1500)]
    adjustments = late_files.reprice_months(updated_df, terms, ledger)
    assert collect_sorted_rows(adjustments, "row_id", "adjustment") == [
        *credits,
        (21, 8500),
    ]
    rewritten_partitions = {
        path.parent.name for path in list_data_files(tmp_path / "priced" / "version=1")
    }
    assert rewritten_partitions == {f"billing_month={JANUARY}"}

    reversals = late_files.reprice_months(
        updated_df.filter("row_id <> 16"), terms, ledger
    )
    assert collect_sorted_rows(reversals, "row_id", "adjustment") == [(16, -20001)]


@pytest.mark.parametrize(
    "name", [".git/HEAD", "_notes.txt", "part-time.xlsx", "a=1/mine.txt"]
)
def test_does_not_overwrite_directory_with_non_spark_files(spark, tmp_path, name):
    with pytest.raises(OutputError, match="not replaced"):
        write_table(spark.range(1), write_files(tmp_path, {name: ["mine"]}))
