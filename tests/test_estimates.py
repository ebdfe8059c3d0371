"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from laneledger import jobs
from laneledger.plans.summaries.sketches import estimate_distinct
from laneledger.specs import expand_placeholders
from tests.support.comparing import collect_sorted_rows, run_sql
from tests.support.tables import (
    FEBRUARY,
    make_parcel,
    read_rows,
    make_shipments,
    write_tables,
)

DISTINCT_COUNTS_SQL = (
    "count(*) AS n, count(DISTINCT tracking_id) AS t, count(DISTINCT shipper_id) AS s"
)


def assert_close_counts(estimates_df, data_dir, query):
    assert collect_sorted_rows(estimates_df) == [
        (
            *exact,
            *(
                pytest.approx(n, rel=0.05, abs=2) if n else 0
                for n in (parcels, shippers)
            ),
        )
        for *exact, parcels, shippers in collect_sorted_rows(
            run_sql(data_dir, expand_placeholders(query))
        )
    ]


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    query = (
        f"SELECT volume_region, billing_month, {DISTINCT_COUNTS_SQL}"
        " FROM {{regional_rows}} GROUP BY volume_region, ROLLUP (billing_month)"
    )
    assert_close_counts(jobs.approx_distinct_volume(spark, any_dir), any_dir, query)


def test_stored_sketches_merge_across_selected_months(spark, sample_dir, tmp_path):
    jobs.approx_distinct_volume(spark, sample_dir, str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path / "volume_sketches"))
    filtered_df = sketches_df.filter(col("billing_month") != FEBRUARY)
    estimates_df = estimate_distinct(filtered_df, ["volume_region"])
    query = (
        f"SELECT volume_region, {DISTINCT_COUNTS_SQL}"
        " FROM {{regional_rows}} WHERE month(billing_month) <> 2 GROUP BY volume_region"
    )
    assert_close_counts(estimates_df, sample_dir, query)


def assert_quantiles_within_tolerance(spark, data_dir):
    weights_by_dest = {}
    for row in read_rows(data_dir, "shipments"):
        if row["weight"] is not None:
            weights_by_dest.setdefault(row["dest"], []).append(row["weight"])
    result = collect_sorted_rows(jobs.approx_weight_quantiles(spark, data_dir))
    assert len(result) == len(weights_by_dest)
    for dest, count, *estimates, max_weight in result:
        sorted_weights = sorted(weights_by_dest[dest])
        assert (count, max_weight) == (len(sorted_weights), sorted_weights[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_weights, estimate) + 1
            max_rank = bisect_right(sorted_weights, estimate)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_quantiles_are_observed_weights_within_rank_tolerance(spark, any_dir):
    assert_quantiles_within_tolerance(spark, any_dir)


def test_quantile_accuracy_for_skewed_destination_with_distinct_weights(
    spark, tmp_path
):
    skewed_rows = (
        make_parcel("T", str(Decimal(n * 7919 % 30011) / 1000), "Solo")
        for n in range(30_000)
    )
    rows = make_shipments(*skewed_rows, make_parcel("T", "999999999999.999999", "Ubud"))
    assert_quantiles_within_tolerance(spark, write_tables(tmp_path, shipments=rows))
