"""Unit tests for the column functions that implement the billing rules."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from laneledger.functions.csv_cells import ends_inside_quotes, split_cells, value_cells
from laneledger.functions.numbers import subtract_amounts, rate_value, weight_value
from laneledger.functions.text import loose_key, parse_time
from laneledger.functions.tiers import tier_for_count
from laneledger.functions.weights import weight_band
from laneledger.terms import STANDARD_POLICY, BillingPolicy


@pytest.fixture
def check(spark):
    def assert_outputs(function, cases, input_type="string"):
        input_df = spark.tvf.explode(lit(list(cases)).cast(f"array<{input_type}>"))
        outputs = [
            value for (value,) in input_df.select(function(col("col"))).collect()
        ]
        assert dict(zip(cases, outputs)) == cases

    return assert_outputs


def test_rate_value_parses_integers_ignoring_commas_and_outer_spaces(check):
    valid = {
        "12,500": 12500,
        "1,234,567": 1234567,
        " 900 ": 900,
        "1,2": 12,
        "-500": -500,
    }
    invalid = ["", "12.500", "Rp 900", "-", "9 00", "900\n", "1234567890123", None]
    check(rate_value, valid | dict.fromkeys(invalid))


def test_weight_value_parses_plain_decimals_and_rounds_half_up(check):
    valid = {" 2.5 ": "2.5", "+.5": "0.5", "3.": "3", "-0.0000005": "-0.000001"}
    invalid = [
        "1,5",
        "2 kg",
        "1e2",
        ".",
        "NaN",
        "1000000000000",
        "999999999999.9999995",
    ]
    check(
        weight_value,
        {text: Decimal(n) for text, n in valid.items()} | dict.fromkeys(invalid),
    )


def test_parse_time_requires_valid_full_timestamp(check):
    invalid = [
        "2025-02-30 10:00:00",
        "2025-05-07T10:08:14",
        "2025-05-07",
        "2025-05-07 24:00:00",
    ]
    check(
        parse_time,
        {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)} | dict.fromkeys(invalid),
    )


def test_loose_key_uppercases_only_ascii_and_trims_only_spaces(check):
    check(loose_key, {" ab1 ": "AB1", "straße é": "STRAßE é", "\ta": "\tA", None: None})


@pytest.mark.parametrize(
    ("thresholds", "tiers"),
    [
        (
            [10, 20, 30, 40, 50],
            {0: 0, 9: 0, 10: 1, 19: 1, 20: 2, 30: 3, 40: 4, 49: 4, 50: 5},
        ),
        ([None, None, None, None, None], {1: 5}),
        ([None, 20, 30, 40, 50], {5: 5, 25: 2}),
        ([10, 20, None, 40, 50], {15: 1, 25: 5, 45: 4}),
        ([20, 10, 30, 40, 50], {15: 0, 20: 2}),
    ],
)
def test_tier_for_count_defaults_to_top_tier_when_no_band_matches(
    check, thresholds, tiers
):
    check(
        lambda count: tier_for_count(count, lit(thresholds).cast("array<bigint>")),
        tiers,
        "bigint",
    )


@pytest.mark.parametrize(
    ("policy", "bands"),
    [
        (
            STANDARD_POLICY,
            {"-2": 1, "0": 1, "1.3": 1, "1.300001": 2, "2.3": 2, None: None},
        ),
        (
            STANDARD_POLICY,
            {"999999999998.300001": 999999999999, "999999999999.9": 10**12},
        ),
        (
            BillingPolicy(Decimal("0.5"), minimum_weight=2),
            {"0.1": 2, "2.5": 2, "2.51": 3},
        ),
    ],
)
def test_weight_band_upper_bound_is_inclusive(check, policy, bands):
    check(lambda weight: weight_band(weight, policy), bands, "decimal(18,6)")


def test_subtract_amounts_preserves_decimal_scale(check):
    cases = {"0.00000003": Decimal("0.00000006")}
    check(lambda total: subtract_amounts(total, -total), cases, "decimal(38,8)")


def test_split_cells_splits_on_unquoted_commas(check):
    cases = {
        "": [""],
        " a ,,b,": [" a ", "", "b", ""],
        '"x""y, z","",\\': ['x"y, z', "", "\\"],
        '"two\nlines",""""': ["two\nlines", '"'],
        '5" box,7" box': ['5" box', '7" box'],
        '"' + 50_000 * 'a""' + '",b': [50_000 * 'a"', "b"],
    }
    check(split_cells, cases)


def test_quoted_and_unquoted_na_markers_parse_as_null(check):
    check(value_cells, {'NA,"N/A",,"", NA,na': [None, None, None, None, " NA", "na"]})


def test_only_leading_quote_opens_quoted_cell(check):
    cases = {
        'a,"b': True,
        '"a""': True,
        '5" box,"b': True,
        '"a",b': False,
        '5" box': False,
    }
    check(ends_inside_quotes, cases)


@pytest.mark.parametrize(
    "rules",
    [
        {"weight_tolerance": 0.3},
        {"weight_tolerance": Decimal(1)},
        {"return_factor": Decimal("1.125")},
        {"rows_per_file": 0},
    ],
)
def test_billing_policy_rejects_invalid_rules(rules):
    with pytest.raises((TypeError, ValueError)):
        BillingPolicy(**rules)
