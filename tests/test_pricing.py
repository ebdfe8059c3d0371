"""Test volume tiers and charges against manually calculated values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from laneledger import BillingPolicy, earned_tiers, jobs, price_parcels
from laneledger.errors import UnpricedParcelsError
from laneledger.functions.charges import billed_amount
from laneledger.operators.batches import with_billed_weight
from laneledger.operators.loads import price_lanes
from laneledger.operators.tariffs import (
    amount_at_tariff,
    compute_lane_tariffs,
    with_tariff,
)
from laneledger.plans.billing.controls import reconcile_row_counts
from laneledger.plans.billing.pricing import compare_weight_rounding
from laneledger.sources.tables import read_shipments, read_terms
from tests.support import worked_example as example
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import (
    make_dataframe,
    make_lane,
    make_parcel,
    read_rows,
    make_shipments,
)

CHARGE_COLUMNS = (
    "row_id",
    "billed_weight",
    "rate_used",
    "base_charge",
    "return_charge",
)
LANES = example.TABLES["lane_rates"]


def test_assigns_expected_tier_per_region(spark):
    tiers = earned_tiers(example.make_parcels_df(spark), example.terms(spark))
    assert (
        collect_sorted_rows(tiers, "volume_region", "parcel_count", "tier_label")
        == example.EXPECTED_TIERS
    )


def test_computes_expected_charge_per_parcel(spark):
    priced = price_parcels(
        example.make_parcels_df(spark), example.terms(spark, BillingPolicy(strict=True))
    )
    assert collect_sorted_rows(priced, *CHARGE_COLUMNS) == example.EXPECTED_CHARGES


def test_policy_can_round_heaviest_parcel_and_override_return_surcharge(spark):
    policy = BillingPolicy(round_heaviest=True, return_factor=Decimal("1.5"))
    priced = price_parcels(example.make_parcels_df(spark), example.terms(spark, policy))
    changed = set(collect_sorted_rows(priced, *CHARGE_COLUMNS)) - set(
        example.EXPECTED_CHARGES
    )
    assert changed == {
        (8, 3, 20001, 60003, Decimal("90004.5")),
        (9, 6, 80000, 480000, None),
    }


@pytest.mark.parametrize(
    ("weights", "billed", "fully_rounded"),
    [
        ("0.2 0.9", "0.2 0.9", "1 1"),
        ("0.2 1.2 1.8", "1 1 1.8", "1 1 2"),
        ("-2 0 1.3 1.31 2.3", "1 1 1 2 2", "1 1 1 2 2"),
        ("2.5 5.3 5.31 5.8", "3 5 5.31 5.8", "3 5 6 6"),
        ("5.8 6.0", "6 6", "6 6"),
    ],
)
def test_weight_rounding_skips_bands_above_batch_max_weight(
    spark, weights, billed, fully_rounded
):
    batch = make_shipments(
        *(make_parcel("T", weight, "Bogor") for weight in weights.split())
    )
    rounded = collect_sorted_rows(
        compare_weight_rounding(make_dataframe(spark, "shipments", batch))
    )
    assert [row[2] for row in rounded] == list(map(Decimal, billed.split()))
    assert [row[3] for row in rounded] == list(map(Decimal, fully_rounded.split()))


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        (make_parcel("T", "1", "Jakarta", origin="Bandung"), "no_lane"),
        (make_parcel("T", "1", "Bandung", origin="jakarta"), "no_lane"),
        (make_parcel("T", "1", "Bogor"), "no_tier"),
        (make_parcel("T", "1", "Denpasar", origin="Solo"), "bad_rate"),
    ],
)
def test_unpriced_parcel_is_flagged_by_default_and_raises_in_strict_mode(
    spark, row, reason
):
    batch = make_dataframe(spark, "shipments", make_shipments(row))
    lanes = [*LANES, make_lane("Solo", "Denpasar", ["12.500", *"12345"])]
    priced = price_parcels(batch, example.terms(spark, lane_rates=lanes))
    assert collect_sorted_rows(priced, "reject_reason", "base_charge") == [
        (reason, None)
    ]
    with pytest.raises(UnpricedParcelsError, match=f"1 {reason}.*{row['dest']}"):
        price_parcels(
            batch, example.terms(spark, BillingPolicy(strict=True), lane_rates=lanes)
        )


def test_pricing_uses_tier_of_lane_region_not_parcel_region(spark):
    lanes = [LANES[0] | {"pricing_region": "Bali"}]
    priced = price_parcels(
        example.make_parcels_df(spark), example.terms(spark, lane_rates=lanes)
    )
    actual = collect_sorted_rows(
        priced.filter("row_id = 1"), "volume_region", "dest_island", "rate_used"
    )
    assert actual == [("West Java", "Bali", 10000)]


def test_lane_join_keys_with_same_concatenation_do_not_collide(spark):
    terms = example.terms(
        spark,
        region_map=[{"dest": "C", "volume_region": "Bali"}],
        lane_rates=[make_lane("AB", "C", "111111"), make_lane("A", "BC", "222222")],
    )
    batch = make_dataframe(
        spark, "shipments", make_shipments(make_parcel("T", "1", "C", origin="AB"))
    )
    assert collect_sorted_rows(price_parcels(batch, terms), "rate_used") == [(1,)]


def test_reconciliation_detects_join_fanout_from_duplicate_lane(spark):
    terms = example.terms(spark, lane_rates=[*LANES, LANES[-1]])
    assert reconcile_row_counts(
        example.make_parcels_df(spark), terms
    ).first().asDict() == {
        "input_rows": 10,
        "mapped_rows": 10,
        "lane_rows": 11,
        "output_rows": 11,
        "routed_rows": 9,
        "unrouted_rows": 2,
        "unpriced_rows": 0,
        "multiplied_parcels": 1,
        "regions_without_thresholds": 1,
        "balanced": False,
    }


def test_lane_totals_and_tariffs_match_parcel_pricing_under_custom_policy(
    spark, awkward_dir
):
    policy = BillingPolicy(
        Decimal("0.25"), 2, round_heaviest=True, return_factor=Decimal("1.07")
    )
    parcels = read_shipments(spark, awkward_dir)
    terms = read_terms(spark, awkward_dir, policy)
    priced = price_parcels(parcels, terms, monthly=True)

    def sum_amounts(df, *keys):
        return collect_sorted_rows(df.groupBy(*keys).agg(F.sum(billed_amount())))

    assert sum_amounts(
        price_lanes(parcels, terms, monthly=True), "dest"
    ) == sum_amounts(priced, "dest")
    billed_weight_df = with_billed_weight(parcels, policy, monthly=True)
    tariff_df = with_tariff(
        billed_weight_df,
        compute_lane_tariffs(parcels, terms, monthly=True),
        monthly=True,
    )
    assert collect_sorted_rows(
        tariff_df.select("row_id", amount_at_tariff())
    ) == sum_amounts(priced, "row_id")


def test_column_profile_matches_stored_schema_and_counts(spark, any_dir):
    profile = jobs.profile_columns(spark, any_dir).collect()
    for table in ("shipments", "region_map", "volume_tiers", "lane_rates"):
        rows = read_rows(any_dir, table)
        dtypes = spark.read.parquet(f"{any_dir}/{table}.parquet").dtypes
        assert {tuple(stats) for stats in profile if stats.table_name == table} == {
            (
                table,
                name,
                position,
                dtype,
                len(rows),
                sum(row[name] is not None for row in rows),
            )
            for position, (name, dtype) in enumerate(dtypes, start=1)
        }
