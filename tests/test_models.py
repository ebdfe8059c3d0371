"""Test models against simple baselines on held-out data and check for target leakage."""

import os
from math import isfinite

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from laneledger import jobs
from laneledger.plans.models.anomalies import score_anomalies
from laneledger.plans.models.missing_weights import estimate_weights
from laneledger.plans.models.return_risk import ReturnRiskModel
from laneledger.plans.models.tariffs import estimate_rates
from laneledger.plans.models.volume_forecast import forecast_volumes
from laneledger.sources.tables import read_shipments, read_table, read_terms
from laneledger.specs import expand_placeholders
from tests.support.comparing import collect_sorted_rows, run_sql
from tests.support.tables import (
    APRIL,
    make_dataframe,
    make_lane,
    make_parcel,
    make_shipments,
    write_tables,
)

IS_APRIL = "billing_month = DATE '2025-04-01'"


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sized_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def load_extract(data_dir):
    shipments = pd.read_parquet(f"{data_dir}/shipments.parquet").set_index("row_id")
    return shipments.astype({"weight": float, "cod_value": float})


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_forecast_error_is_within_tolerance_of_global_growth_baseline(spark, sized_dir):
    counts_sql = """
        SELECT volume_region, billing_month = DATE '2025-04-01' AS latest, count(tracking_id) AS n,
               count(tracking_id) FILTER (received_at < billing_month + INTERVAL 15 DAY) AS seen
        FROM {{regional_rows}} GROUP BY ALL ORDER BY ALL
    """
    counts = (
        run_sql(sized_dir, expand_placeholders(counts_sql))
        .to_pandas()
        .set_index("volume_region")
    )
    train = counts[~counts.latest]
    holdout = counts[counts.latest]
    result = to_pandas(jobs.forecast_month_end_volume(spark, sized_dir))
    result = result.set_index("volume_region").sort_index()
    assert result.seen_count.equals(holdout.seen) and result.actual_count.equals(
        holdout.n
    )
    baseline_error = (
        (holdout.seen * train.n.sum() / train.seen.sum() - holdout.n).abs().sum()
    )
    assert (
        result.forecast_count - holdout.n
    ).abs().sum() <= baseline_error + 0.01 * holdout.n.sum()


def test_forecast_ignores_second_half_of_current_month(spark, sample_dir):
    parcels = read_shipments(spark, sample_dir)
    terms = read_terms(spark, sample_dir)
    mid_month = parcels.where(
        f"NOT {IS_APRIL} OR received_at < TIMESTAMP_NTZ '2025-04-16'"
    )
    full_df, partial_df = (forecast_volumes(df, terms) for df in (parcels, mid_month))
    assert collect_sorted_rows(full_df.drop("actual_count")) == collect_sorted_rows(
        partial_df.drop("actual_count")
    )


def test_forecast_falls_back_to_observed_count_without_history(spark, example_dir):
    forecast = jobs.forecast_month_end_volume(spark, example_dir)
    assert ("West Java", 3, 3, 3, 2) in collect_sorted_rows(forecast)


def test_return_risk_beats_cash_on_delivery_baseline(spark, sized_dir):
    shipments = load_extract(sized_dir).query(
        "status in ('Completed', 'Returned to Sender')"
    )
    shipments = shipments.assign(
        returned=shipments.status != "Completed", cod=shipments.cod_value > 0
    )
    train = shipments[shipments.billing_month < APRIL]
    holdout = shipments[shipments.billing_month == APRIL]
    scored = (
        to_pandas(jobs.return_risk_model(spark, sized_dir))
        .set_index("row_id")
        .sort_index()
    )
    assert scored.returned.equals(holdout.returned)

    def log_loss(probability):
        return -np.log(probability.where(holdout.returned, 1 - probability)).mean()

    baseline = holdout.cod.map(train.groupby("cod").returned.mean())
    assert log_loss(scored.return_probability) < log_loss(baseline)


def test_saved_risk_model_requires_only_creation_time_features(
    spark, awkward_dir, tmp_path
):
    scored = jobs.return_risk_model(spark, awkward_dir, str(tmp_path)).drop("returned")
    feature_cols = "shipper_id cod_value service_level delivery_type to_zone parcel_size_id".split()
    new_parcels = read_shipments(spark, awkward_dir).select("row_id", *feature_cols)
    rescored = ReturnRiskModel.load(spark, str(tmp_path / "return_risk_model")).score(
        new_parcels
    )
    assert (
        set(collect_sorted_rows(rescored, "row_id", "return_probability"))
        > set(collect_sorted_rows(scored))
        != set()
    )


def test_return_risk_scores_parcels_without_training_data(spark, example_dir):
    scored = collect_sorted_rows(
        jobs.return_risk_model(spark, example_dir), "return_probability"
    )
    assert len(scored) == 9 and all(0 < probability < 1 for (probability,) in scored)


def test_estimated_weights_beat_size_class_median_baseline(spark, sized_dir):
    shipments = load_extract(sized_dir).fillna({"parcel_size_id": -1})
    valid = shipments[shipments.weight > 0]
    train = valid[valid.billing_month < APRIL]
    holdout = valid[valid.billing_month == APRIL]
    result = to_pandas(jobs.impute_missing_weights(spark, sized_dir))
    result = result.set_index("row_id").sort_index()
    assert result.query("row_role == 'check'").index.equals(holdout.index)
    assert result.query("row_role == 'imputed'").index.equals(
        shipments.index.difference(valid.index)
    )
    baseline = holdout.parcel_size_id.map(
        train.groupby("parcel_size_id").weight.median()
    )
    mae = (result.estimated_weight[holdout.index] - holdout.weight).abs().mean()
    assert mae < 0.95 * (baseline - holdout.weight).abs().mean()


def test_estimated_weights_have_no_target_leakage(spark, awkward_dir):
    parcels = read_shipments(spark, awkward_dir)
    train = parcels.where(f"NOT {IS_APRIL}")
    holdout = parcels.where(IS_APRIL)
    without_target = estimate_weights(holdout.drop("weight"), train)
    assert collect_sorted_rows(
        estimate_weights(holdout, train).drop("weight")
    ) == collect_sorted_rows(without_target)


@pytest.mark.parametrize("tables", ["awkward_dir", "example_dir"])
def test_estimated_weights_and_rates_are_always_positive(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weights = collect_sorted_rows(
        jobs.impute_missing_weights(spark, data_dir), "estimated_weight"
    )
    rates = collect_sorted_rows(
        jobs.estimate_missing_lane_rates(spark, data_dir), "estimated_rate"
    )
    assert (
        weights
        and rates
        and all(value > 0 and isfinite(value) for (value,) in weights + rates)
    )


def test_estimated_rates_cover_all_lanes_and_beat_product_of_means_baseline(
    spark, sample_dir
):
    lanes = to_pandas(jobs.estimate_missing_lane_rates(spark, sample_dir))
    known = lanes.dropna(subset="known_rate")
    assert not lanes.duplicated(["origin", "dest"]).any()
    assert len(known) < len(lanes) == known.origin.nunique() * known.dest.nunique()
    origin_mean = known.groupby("origin").known_rate.transform("mean")
    dest_mean = known.groupby("dest").known_rate.transform("mean")

    def mape(estimate):
        return (estimate / known.known_rate - 1).abs().mean()

    assert mape(known.estimated_rate) < 0.5 * mape(
        origin_mean * dest_mean / known.known_rate.mean()
    )


def test_estimated_rates_have_no_target_leakage(spark, sample_dir):
    lane_rates = read_table(spark, sample_dir, "lane_rates")
    before = estimate_rates(lane_rates).dropna().orderBy("origin", "dest").first()
    is_lane = (col("origin") == before.origin) & (col("dest") == before.dest)
    modified_rates = lane_rates.withColumn(
        "rate_0", when(is_lane, "1").otherwise(col("rate_0"))
    )
    after = estimate_rates(modified_rates).where(is_lane).first()
    assert (after.known_rate, after.estimated_rate) == (1, before.estimated_rate)


def test_single_lane_gets_default_rate_estimate(spark):
    single_lane = make_dataframe(
        spark, "lane_rates", [make_lane("A", "B", ["500"], region=None)]
    )
    assert collect_sorted_rows(estimate_rates(single_lane)) == [("A", "B", 500, 1.0)]


def test_shipper_segments_are_compact_and_converged(spark, sized_dir):
    shipments = load_extract(sized_dir)
    shipments = shipments.assign(
        returned=shipments.status == "Returned to Sender", cod=shipments.cod_value > 0
    )
    expected = shipments.groupby("shipper_id").agg(
        parcel_rows=("cod", "size"),
        mean_weight=("weight", "mean"),
        return_share=("returned", "mean"),
        cod_share=("cod", "mean"),
    )
    result = (
        to_pandas(jobs.shipper_segments(spark, sized_dir))
        .set_index("shipper_id")
        .sort_index()
    )
    features = result.drop(columns="segment")
    np.testing.assert_allclose(features, expected.fillna(0), atol=1e-12)

    points = features.assign(parcel_rows=np.log(features.parcel_rows))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.6 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("shippers", [1, 3])
def test_identical_shippers_share_a_segment(spark, tmp_path, shippers):
    rows = make_shipments(
        *(make_parcel("T", None, "Solo", shipper_id=n) for n in range(shippers))
    )
    result = jobs.shipper_segments(spark, write_tables(tmp_path, shipments=rows))
    assert collect_sorted_rows(result) == [
        (n, 1, 0.0, 0.0, 0.0, 0) for n in range(shippers)
    ]


def test_injected_billing_errors_get_high_anomaly_scores(spark, sized_dir):
    # The 10x errors are synthetic, injected only for this test.
    fault = col("row_id") % 200
    corrupted = read_shipments(spark, sized_dir).withColumns(
        {
            col_name: when(fault == fault_id, col(col_name) * 10).otherwise(
                col(col_name)
            )
            for fault_id, col_name in enumerate(["weight", "delivery_fee", "total_fee"])
        }
    )
    scores = to_pandas(score_anomalies(corrupted).withColumn("fault", fault))
    assert len(scores) == corrupted.count() and np.isfinite(scores.anomaly_score).all()
    threshold = scores[scores.fault > 2].anomaly_score.quantile(0.97)
    for fault_id in range(3):
        assert (scores[scores.fault == fault_id].anomaly_score > threshold).mean() > 0.9
    assert scores[scores.fault == 2].main_signal.mode()[0] == "total_for_fees"


def test_every_edge_case_parcel_gets_valid_anomaly_score(spark, awkward_dir):
    scores = collect_sorted_rows(
        jobs.billing_anomalies(spark, awkward_dir), "anomaly_score"
    )
    assert len(scores) == read_shipments(spark, awkward_dir).count()
    assert all(score >= 0 and isfinite(score) for (score,) in scores)


@pytest.mark.parametrize(
    "job",
    [
        jobs.forecast_month_end_volume,
        jobs.return_risk_model,
        jobs.impute_missing_weights,
        jobs.estimate_missing_lane_rates,
        jobs.shipper_segments,
        jobs.billing_anomalies,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
