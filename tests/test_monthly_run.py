"""End-to-end tests for the monthly billing run, from raw files and a lookup workbook."""

import pytest

from laneledger import BillingPolicy
from laneledger.errors import ControlTotalError, InputError, UnpricedParcelsError
from laneledger.plans.billing import monthly_run
from laneledger.plans.billing.monthly_run import run_monthly_billing
from laneledger.specs import load_sql_spec
from tests.support.comparing import assert_matches_sql, collect_sorted_rows
from tests.support.stopping import stopped_at
from tests.support.tables import group_lines_by_file, read_rows, write_files


def prepare_raw_inputs(data_dir, target_dir):
    input_dir = write_files(
        target_dir, group_lines_by_file(read_rows(data_dir, "billing_lines"))
    )
    return input_dir, f"{data_dir}/lookup_sheets.parquet"


def test_rerun_overwrites_output_of_interrupted_run(
    spark, sample_dir, awkward_dir, tmp_path
):
    output_dir = tmp_path / "out"
    with stopped_at(monthly_run, "write_export", after=True):
        run_monthly_billing(
            spark, *prepare_raw_inputs(sample_dir, tmp_path / "first"), str(output_dir)
        )
    totals = run_monthly_billing(
        spark, *prepare_raw_inputs(awkward_dir, tmp_path / "second"), str(output_dir)
    )

    assert (
        assert_matches_sql(totals, awkward_dir, load_sql_spec("raw_control_totals"))
        == 14
    )
    unpriced = spark.read.parquet(str(output_dir / "unpriced_parcels"))
    assert (
        unpriced.count()
        == dict(collect_sorted_rows(totals, "bucket", "row_count"))["unpriced"]
        > 0
    )
    profile = spark.read.csv(str(output_dir / "input_profile"), header=True)
    expected_tables = {"extract", "region_map", "volume_tiers", "lane_rates"}
    assert {row.table_name for row in profile.collect()} == expected_tables


def test_strict_run_fails_after_tier_report_and_before_export(
    spark, awkward_dir, tmp_path
):
    inputs = prepare_raw_inputs(awkward_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    with pytest.raises(UnpricedParcelsError):
        run_monthly_billing(spark, *inputs, str(output_dir), BillingPolicy(strict=True))
    assert (output_dir / "tier_report").exists() and (
        output_dir / "unpriced_parcels"
    ).exists()
    assert not (output_dir / "export").exists()


def test_run_without_input_files_fails_and_writes_nothing(spark, empty_dir, tmp_path):
    with pytest.raises(InputError):
        run_monthly_billing(
            spark,
            *prepare_raw_inputs(empty_dir, tmp_path / "in"),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_missing_export_rows_fail_control_total_check(
    spark, awkward_dir, tmp_path, monkeypatch
):
    write_export = monthly_run.write_export
    monkeypatch.setattr(
        monthly_run,
        "write_export",
        lambda *args: write_export(*args).filter("line_no <> 2"),
    )
    with pytest.raises(ControlTotalError):
        run_monthly_billing(
            spark,
            *prepare_raw_inputs(awkward_dir, tmp_path / "in"),
            str(tmp_path / "out"),
        )


def test_strict_run_fails_on_malformed_record(spark, awkward_dir, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["Tracking ID,L2 Name", 'T1,"cut off']}
    )
    paths = input_dir, f"{awkward_dir}/lookup_sheets.parquet", str(tmp_path / "out")
    with pytest.raises(InputError, match="1 records cannot be read"):
        run_monthly_billing(spark, *paths, BillingPolicy(strict=True))
    assert not (tmp_path / "out" / "export").exists()
    assert set(
        collect_sorted_rows(run_monthly_billing(spark, *paths), "row_count")
    ) == {(0,)}
