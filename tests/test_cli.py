"""Tests for the command-line interface."""

import pytest

from laneledger import jobs
from laneledger.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in ["run_monthly_billing", *jobs.__all__])


def test_job_writes_tables_and_prints_result(example_dir, tmp_path, capsys):
    assert main(["region_tiers", example_dir, "--output-dir", str(tmp_path)]) == 0
    assert "Tier 2 Rate" in capsys.readouterr().out
    assert list((tmp_path / "tier_report").glob("*.csv"))


def test_passes_options_to_job_and_saves_result(spark, example_dir, tmp_path):
    result_path = str(tmp_path / "result")
    assert (
        main(["filter_range", example_dir, "--up-to", "2.31", "--save-as", result_path])
        == 0
    )
    assert sorted(row.row_id for row in spark.read.parquet(result_path).collect()) == [
        3,
        4,
        8,
    ]


def test_strict_failure_exits_nonzero_and_prints_reason(awkward_dir, capsys):
    assert main(["price_shipments", awkward_dir, "--strict"]) == 1
    assert "no_lane" in capsys.readouterr().err
