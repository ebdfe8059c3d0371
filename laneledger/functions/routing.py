"""Expressions for lane keys and for routing priced rows to export buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, replace, when

from laneledger.functions.charges import is_rejected
from laneledger.functions.text import is_empty
from laneledger.terms import BillingPolicy

LANE_KEYS = ["origin", "dest"]

# Buckets for rows with a null export region, an unlisted region, or no rate, respectively.
BLANK = "blank"
UNROUTED = "unrouted"
UNPRICED = "unpriced"


def concat_lane_key() -> Column:
    """Concatenate origin and destination (null if either is null). Distinct lanes can collide."""
    return concat(*LANE_KEYS)


def has_origin_and_dest() -> Column:
    """Return whether origin and destination are both non-null and non-empty."""
    return ~(is_empty(col("origin")) | is_empty(col("dest")))


def bucket_names(policy: BillingPolicy) -> list[str]:
    """Return the names of all possible export buckets."""
    region_buckets = [region.replace(" ", "_") for region in policy.export_regions]
    return list(dict.fromkeys([*region_buckets, BLANK, UNROUTED, UNPRICED]))


def is_export_region(policy: BillingPolicy) -> Column:
    """Return whether ``dest_island`` is a region with its own export directory."""
    return col("dest_island").isin(*policy.export_regions)


def assign_bucket(policy: BillingPolicy) -> Column:
    """Assign each priced row to exactly one export bucket."""
    region = col("dest_island")
    return (
        when(is_rejected(), UNPRICED)
        .when(region.isNull(), BLANK)
        .when(is_export_region(policy), replace(region, lit(" "), lit("_")))
        .otherwise(UNROUTED)
    )
