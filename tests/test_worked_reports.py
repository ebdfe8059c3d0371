"""Tests that compare reports on ten synthetic parcels with hand-calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest

from laneledger import jobs
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import (
    JANUARY,
    make_lane,
    make_parcel,
    make_shipments,
    write_tables,
)
from tests.support.worked_example import TABLES

SHIPPERS = [1, 1, 2, 2, 1, 1, None, 2, 1, 2]

# Each parcel's row_id is also its creation day in January.
SHIPMENTS = [
    {
        **row,
        "shipper_id": shipper,
        "province": None if row["dest"] == "Bogor" else "P",
        "created_at": datetime(2025, 1, row["row_id"]),
        "delivery_fee": None if row["dest"] == "Batam" else Decimal(10_000),
        "total_fee": Decimal(100 * row["row_id"]),
    }
    for row, shipper in zip(TABLES["shipments"], SHIPPERS, strict=True)
]

EDITS = [
    {
        "edit_id": edit_id,
        "effective_at": datetime(2025, 1, day),
        "edit_type": "set" if rate else "delete",
        **make_lane("Jakarta", "Bandung", 6 * [rate], "West Java", "Yes"),
    }
    for edit_id, day, rate in [
        (2, 2, "200"),
        (3, 4, None),
        (1, 2, "100"),
        (2, 2, "200"),
    ]
]

# Expected rows, keyed by (job name, SQL filter applied to the report).
EXPECTED_REPORTS = {
    ("graduated_tier_charges", "true"): [
        ("Bali", 0, 2, 0, 80004, 80004),
        ("Papua", 5, 1, 0, 464000, 464000),
        ("Riau Islands", 1, 1, 0, 145000, 145000),
        ("West Java", 0, 1, 0, 9000, 10000),
        ("West Java", 1, 1, 0, 9000, 9500),
        ("West Java", 2, 3, 0, 57000, 57000),
    ],
    ("price_as_of_creation", "row_id <= 5"): [
        (1, None, "West Java", 2, 9000, 1, 9000, None, None),
        (2, 2, "West Java", 2, 200, 1, 200, None, None),
        (3, 2, "West Java", 2, 200, 2, 400, None, None),
        (4, 3, None, None, None, 2, None, None, "no_lane"),
        (5, None, "West Java", 2, 7000, 3, 21000, None, None),
    ],
    ("charge_rollup", "depth = 0 OR pricing_region = 'West Java'"): [
        (0, None, None, None, 9, 2, 23.8, 779004.75),
        (1, "West Java", None, None, 5, 2, 9, 75000),
        (2, "West Java", None, None, 1, 1, 3, 21000),
        (2, "West Java", "P", None, 4, 2, 6, 54000),
        (3, "West Java", None, "Bogor", 1, 1, 3, 21000),
        (3, "West Java", "P", "Bandung", 4, 2, 6, 54000),
    ],
    ("shipper_concentration", "true"): [
        ("Bali", 1, 1, 1, 1 / 3, 0, 0),
        ("Bali", 2, 1, 2, 2 / 3, 0, 0),
        ("Papua", 1, 1, 1, 1, 5, 5),
        ("Riau Islands", 2, 1, 1, 1, 1, 0),
        ("West Java", 1, 2, 1, 2 / 3, 2, 0),
        ("West Java", 2, 1, 2, 1, 2, 1),
    ],
    ("top_lanes_per_region", "pricing_region IN ('Bali', 'West Java')"): [
        ("Bali", 1, "Jakarta", "Denpasar", 2, 95004.75, 1),
        ("West Java", 1, "Jakarta", "Bandung", 4, 54000, 0.72),
        ("West Java", 2, "Jakarta", "Bogor", 1, 21000, 0.28),
    ],
    ("next_tier_gap", "true"): [
        ("Bali", 3, 0, 1, 2, None),
        ("Papua", 1, 5, None, None, None),
        ("Riau Islands", 1, 1, 2, 1, 0),
        ("West Java", 3, 2, 3, 1, 0),
    ],
    ("return_surcharge_by_lane", "true"): [
        ("Jakarta", "Bandung", 4, 1 / 4, 0, 1, 0, 0),
        ("Jakarta", "Denpasar", 3, 1 / 3, 1, 0, 0, 15000.75),
    ],
    ("weight_bands", "true"): [
        (JANUARY, 1, 3, 2.5, 0.8, 0.3, 3 / 9),
        (JANUARY, 2, 2, 3.61, 0.69, 0.3, 5 / 9),
        (JANUARY, 3, 2, 4.81, 1.19, 0, 7 / 9),
        (JANUARY, 5, 1, 5.3, 0, 0.3, 8 / 9),
        (JANUARY, 6, 1, 5.8, 0.2, 0, 1),
    ],
    ("charges_at_every_tier", "pricing_region = 'West Java' AND tier IN (0, 2, 5)"): [
        ("West Java", 0, 5, 0, 84000, 0),
        ("West Java", 2, 5, 0, 75000, 9000),
        ("West Java", 5, 4, 1, 45000, 15000),
    ],
    ("duplicate_tracking_ids", "true"): [("T1", 2, 1, 1, 1, 1, "restated", 200)],
    ("uncounted_parcels", "true"): [
        ("Bandung", "no_tracking_id", 1, 1),
        ("Bogor", "unmapped", 1, 1),
    ],
    ("tier_count_sensitivity", "volume_region = 'West Java'"): [
        ("West Java", "as_billed", 3, 2, 0),
        ("West Java", "completed_only", 2, 1, -1),
        ("West Java", "distinct_ids", 2, 1, -1),
        ("West Java", "without_returns", 2, 1, -1),
    ],
    (
        "rounding_tolerance_impact",
        "changed_rows > 0 AND allowance IN (0.2, 0.3, 0.4)",
    ): [
        ("Bali", 0.4, 1, 60003, -20001),
        ("Papua", 0.2, 1, 480000, 16000),
        ("Papua", 0.3, 1, 480000, 16000),
        ("Papua", 0.4, 1, 480000, 16000),
        ("Riau Islands", 0.2, 1, 174000, 29000),
        ("West Java", 0.2, 2, 93000, 18000),
        ("West Java", 0.4, 1, 66000, -9000),
    ],
    ("region_disagreement", "true"): [
        (None, "West Java", "West Java", 1, 1, 21000),
        ("Papua", "Papua", None, 1, 1, 464000),
    ],
    ("billed_vs_repriced", "true"): [
        (None, 0, 1, 0, 0, 0, 0, 0),
        (1, 5, 0, 2, 3, 50000, 523001, -473001),
        (2, 3, 1, 0, 3, 30000, 111003.75, -81003.75),
    ],
}


def collect_rows_with_floats(df):
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in collect_sorted_rows(df)
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = TABLES | {"shipments": SHIPMENTS, "lane_rate_edits": EDITS}
    return write_tables(tmp_path_factory.mktemp("worked"), **tables)


@pytest.mark.parametrize(
    ("job", "shown"), EXPECTED_REPORTS, ids=[job for job, _ in EXPECTED_REPORTS]
)
def test_report_matches_expected_rows(spark, data_dir, job, shown):
    assert (
        collect_rows_with_floats(getattr(jobs, job)(spark, data_dir).filter(shown))
        == EXPECTED_REPORTS[job, shown]
    )


def test_lane_history_counts_each_parcel_in_one_validity_interval(spark, data_dir):
    history = jobs.lane_rate_history(spark, data_dir).filter("dest = 'Bandung'")
    jan_2 = datetime(2025, 1, 2)
    jan_4 = datetime(2025, 1, 4)
    assert collect_sorted_rows(
        history, "edit_id", "valid_from", "valid_to", "rate_0", "parcel_rows"
    ) == [
        (None, None, jan_2, "10,000", 1),
        (2, jan_2, jan_4, "200", 2),
        (3, jan_4, None, None, 1),
    ]


def test_fanout_audit_reports_excess_charges_from_duplicate_lookup_keys(
    spark, tmp_path
):
    lookups_with_duplicates = {
        "lane_rates": [
            *TABLES["lane_rates"],
            make_lane("Jakarta", "Denpasar", 6 * ["100"]),
        ],
        "region_map": [
            *TABLES["region_map"],
            {"dest": "Batam", "volume_region": "Sumatera"},
        ],
    }
    audit = jobs.lookup_fanout_audit(
        spark, write_tables(tmp_path, **TABLES | lookups_with_duplicates)
    )
    assert collect_rows_with_floats(audit) == [
        (6, 2, 1, 2, False, 20101, 100),
        (7, 2, 1, 2, False, None, None),
        (8, 2, 1, 2, False, 75378.75, 375),
        (10, 2, 2, 1, False, 290000, 145000),
    ]


def test_large_weights_and_rates_do_not_lose_precision(spark, tmp_path):
    weight = "123456789012.123457"
    rate = 999_999_999_999
    large_value_tables = {
        "shipments": make_shipments(*1_000 * [make_parcel("T", weight, "Denpasar")]),
        "lane_rates": [make_lane("Jakarta", "Denpasar", 6 * [str(rate)])],
    }
    data_dir = write_tables(tmp_path, **TABLES | large_value_tables)
    lanes = jobs.top_lanes_per_region(spark, data_dir)
    assert collect_sorted_rows(lanes, "amount_total") == [
        (1_000 * 123_456_789_012 * rate,)
    ]


def test_quantile_returns_an_input_weight_at_full_precision(spark, tmp_path):
    weights = [*9 * ["123456789012.123457"], "999999999999"]
    rows = make_shipments(*(make_parcel("T", weight, "Bogor") for weight in weights))
    quantiles = jobs.approx_weight_quantiles(
        spark, write_tables(tmp_path, shipments=rows)
    )
    assert collect_sorted_rows(quantiles, "p50") == [(Decimal(weights[0]),)]
