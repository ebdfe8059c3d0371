"""Tests for the files delivered to finance, read back as plain CSV."""

import csv
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from laneledger import BillingPolicy, jobs, price_parcels
from laneledger.errors import OutputError
from laneledger.plans.billing.export import control_totals, write_export
from laneledger.sources.layout import EXTRACT_HEADERS
from tests.support import worked_example as example
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import write_tables


def read_delivered_files(output_dir):
    files = {}
    for path in (output_dir / "delivery").rglob("[!._]*"):
        if path.is_file():
            with path.open(newline="", encoding="utf-8") as file:
                files[f"{path.parent.name}/{path.name}"] = list(csv.reader(file))
    return files


def test_delivered_files_have_expected_names_and_charges(spark, tmp_path):
    timestamps = [datetime(2025, 1, 2, 3, 4, 5, 250_000 * (n % 2)) for n in range(10)]
    rows = [
        row | {"created_at": ts}
        for row, ts in zip(example.TABLES["shipments"], timestamps)
    ]
    data_dir = write_tables(tmp_path / "in", **example.TABLES | {"shipments": rows})
    policy = BillingPolicy(rows_per_file=3)
    manifest_df = jobs.deliver_finance_files(
        spark, data_dir, str(tmp_path), policy=policy
    )
    assert collect_sorted_rows(
        manifest_df.filter("bucket IN ('Bali', 'West_Java')").drop("bucket")
    ) == [
        ("Bali/Bali_1.csv", 1, 3, "T8", "T7", 4, 80004, Decimal("75003.75"), 2),
        ("Bali/Bali_2.csv", 2, 0, None, None, 0, 0, 0, 0),
        ("West_Java/West_Java_1.csv", 1, 3, "T1", "T3", 4, 36000, 0, 3),
        ("West_Java/West_Java_2.csv", 2, 2, None, "T5", 5, 39000, 0, 2),
    ]
    files = read_delivered_files(tmp_path)
    assert sorted(zip(files)) == collect_sorted_rows(manifest_df, "file_name")
    ((*header,),) = {tuple(lines[0]) for lines in files.values()}
    assert set(EXTRACT_HEADERS) < set(header) and "row_id" not in header
    returned_row, _, null_weight_row = (
        dict(zip(header, line)) for line in files["Bali/Bali_1.csv"][1:]
    )
    charge = Decimal(returned_row["Billing Weight"]) * Decimal(
        returned_row["rate_used"]
    )
    assert charge == Decimal(returned_row["weight_x_rate"]) == 60003
    assert returned_row["Create Time"] == "2025-01-02 03:04:05.25"
    assert null_weight_row["Create Time"] == "2025-01-02 03:04:05"
    assert null_weight_row["Customer Name"] == ' Ann "Q",\nc/o Bo '


def test_rerun_removes_stale_files_and_preserves_unmanaged_files(
    spark, example_dir, tmp_path
):
    for rows_per_file in (1, 100):
        policy = BillingPolicy(rows_per_file=rows_per_file)
        jobs.deliver_finance_files(spark, example_dir, str(tmp_path), policy=policy)
    assert len(read_delivered_files(tmp_path)) == 14
    (tmp_path / "delivery" / "Bali" / "remarks.csv").write_text("checked")
    with pytest.raises(OutputError, match="Bali/remarks.csv"):
        jobs.deliver_finance_files(spark, example_dir, str(tmp_path))
    assert len(read_delivered_files(tmp_path)) == 15


def test_few_files_policy_compacts_small_partitions(spark, tmp_path):
    policy = BillingPolicy(few_files=True)
    priced_df = price_parcels(
        example.make_parcels_df(spark).repartition(10), example.terms(spark, policy)
    )
    totals_df = control_totals(
        write_export(priced_df, str(tmp_path), ["row_id"], policy), policy
    )
    assert totals_df.agg(F.max("file_count"), F.sum("row_count")).first() == (1, 10)
