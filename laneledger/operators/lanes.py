"""Lane rate lookups and per-lane parcel counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from laneledger.functions.numbers import rate_value
from laneledger.functions.routing import LANE_KEYS, has_origin_and_dest
from laneledger.functions.tiers import RATE_COLUMNS
from laneledger.operators.joins import broadcast_if_small, with_counts

LANE_TERM_COLUMNS = [*RATE_COLUMNS, "pricing_region", "intra_flag"]
RATE_TEXT_COLUMNS = tuple(f"{name}_text" for name in RATE_COLUMNS)

# Supported rate edit types.
SET = "set"
DELETE = "delete"


def is_valid_edit() -> Column:
    """Check that a rate edit has non-null lane keys and a supported ``edit_type``."""
    has_lane_keys = col("origin").isNotNull() & col("dest").isNotNull()
    return has_lane_keys & col("edit_type").isin(SET, DELETE).eqNullSafe(True)


def parse_lane_rates(
    lane_rates: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the rate columns as numbers (null if invalid), keeping the original text.

    Parsing once per lane avoids repeating the work for every parcel. ``has_lane`` is always
    true, so a null identifies an unmatched row after an outer join.
    """
    return lane_rates.select(
        *LANE_KEYS,
        *(rate_value(col(name)).alias(name) for name in RATE_COLUMNS),
        *(
            col(name).alias(text_col)
            for name, text_col in zip(RATE_COLUMNS, RATE_TEXT_COLUMNS)
        ),
        "pricing_region",
        "intra_flag",
        lit(True).alias("has_lane"),
        *extra_cols,
    )


def with_lane_rates(df: DataFrame, lane_rates: DataFrame) -> DataFrame:
    """Left join the parsed lane rates on an exact match of origin and destination."""
    return df.join(
        broadcast_if_small(parse_lane_rates(lane_rates), [lane_rates]),
        LANE_KEYS,
        "left",
    )


def get_lowest_existing_rates(lane_rates: DataFrame) -> DataFrame:
    """Return the minimum positive existing rate as ``rate``, for each lane that has one."""
    return (
        parse_lane_rates(lane_rates)
        .filter(has_origin_and_dest() & (col("rate_0") > 0))
        .groupBy(*LANE_KEYS)
        .agg(F.min("rate_0").alias("rate"))
    )


def count_rows_per_lane(df: DataFrame, output_col: str) -> DataFrame:
    """Count rows per origin and destination as ``output_col``."""
    return df.groupBy(*LANE_KEYS).agg(count("*").alias(output_col))


def with_lane_parcel_count(lanes: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add ``parcel_rows``, the number of parcels on the lane. Null lane keys never match."""
    return with_counts(lanes, count_rows_per_lane(parcels, "parcel_rows"), LANE_KEYS)
