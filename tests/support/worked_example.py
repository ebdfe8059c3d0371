"""A synthetic batch of ten parcels with hand-calculated expected tiers and charges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from laneledger.terms import RETURNED, BillingPolicy, PricingTerms
from tests.support.tables import (
    make_dataframe,
    make_lane,
    make_parcel,
    make_shipments,
    make_volume_tier_row,
)

# Bogor is unmapped, Papua has no thresholds, and Riau Islands has no export folder.
TABLES = {
    "region_map": [
        {"dest": "Bandung", "volume_region": "West Java"},
        {"dest": "Bandung", "volume_region": "West Java"},
        {"dest": "Denpasar", "volume_region": "Bali"},
        {"dest": "Jayapura", "volume_region": "Papua"},
        {"dest": "Batam", "volume_region": "Riau Islands"},
    ],
    "volume_tiers": [
        make_volume_tier_row("West Java", 2, 3, 4, 5, 6),
        make_volume_tier_row("Bali", 5, 6, 7, 8, 9),
        make_volume_tier_row("Riau Islands", 1, 2, 3, 4, 5),
    ],
    "lane_rates": [
        make_lane("Jakarta", dest, rates.split(), region, intra_flag)
        for dest, rates, region, intra_flag in [
            ("Bandung", "10,000 9,500 9,000 8,500 8,000 7,500", "West Java", "Yes"),
            ("Bogor", "8,000 7,500 7,000 6,500 6,000 tbd", "West Java", "Yes"),
            ("Denpasar", "20,001 19,000 18,000 17,000 16,000 15,000", "Bali", "No"),
            ("Jayapura", "90,000 88,000 86,000 84,000 82,000 80,000", "Papua", "No"),
            (
                "Batam",
                "30,000 29,000 28,000 27,000 26,000 25,000",
                "Riau Islands",
                "No",
            ),
        ]
    ],
    "shipments": make_shipments(
        make_parcel("T1", "0.2", "Bandung"),
        make_parcel("T1", "1.3", "Bandung"),
        make_parcel("T3", "1.31", "Bandung", status=RETURNED),
        make_parcel(None, "2.3", "Bandung"),
        make_parcel("T5", "2.5", "Bogor"),
        make_parcel("T6", "1.0", "Denpasar", status=None),
        make_parcel("T7", None, "Denpasar", customer_name=' Ann "Q",\nc/o Bo '),
        make_parcel("T8", "2.31", "Denpasar", status=RETURNED),
        make_parcel("T9", "5.8", "Jayapura"),
        make_parcel("T10", "5.3", "Batam"),
    ),
}

# volume_region, parcel_count, tier_label
EXPECTED_TIERS = [
    ("Bali", 3, "Existing Rate"),
    ("Papua", 1, "Tier 5 Rate"),
    ("Riau Islands", 1, "Tier 1 Rate"),
    ("West Java", 3, "Tier 2 Rate"),
]

# row_id, billed_weight, rate_used, base_charge, return_charge
EXPECTED_CHARGES = [
    (1, 1, 9000, 9000, None),
    (2, 1, 9000, 9000, None),
    (3, 2, 9000, 18000, None),
    (4, 2, 9000, 18000, None),
    (5, 3, 7000, 21000, None),
    (6, 1, 20001, 20001, None),
    (7, None, 20001, None, None),
    (8, 3, 20001, 60003, Decimal("75003.75")),
    (9, Decimal("5.8"), 80000, 464000, None),
    (10, 5, 29000, 145000, None),
]

# bucket, row_count, surcharged_rows, base_total, return_total (non-empty buckets only)
EXPECTED_BUCKET_TOTALS = [
    ("Bali", 3, 1, 80004, Decimal("75003.75")),
    ("West_Java", 5, 0, 75000, 0),
    ("blank", 1, 0, 464000, 0),
    ("unrouted", 1, 0, 145000, 0),
]


def make_parcels_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of the ten example parcels."""
    return make_dataframe(spark, "shipments", TABLES["shipments"])


def terms(
    spark: SparkSession, policy: BillingPolicy | None = None, **overrides
) -> PricingTerms:
    """Build the example's pricing terms, replacing any lookup tables given in ``overrides``."""
    names = ("region_map", "volume_tiers", "lane_rates")
    lookup_dfs = (
        make_dataframe(spark, name, overrides.get(name, TABLES[name])) for name in names
    )
    return PricingTerms(*lookup_dfs, policy or BillingPolicy())
