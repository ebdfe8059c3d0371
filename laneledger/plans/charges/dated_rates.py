"""Point-in-time pricing using the lane rates in effect when each parcel was created."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, least, lit, sequence

from laneledger.functions.numbers import integer_divide
from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.batches import batch_tiers, with_billed_weight
from laneledger.operators.joins import broadcast_if_small, null_safe_join
from laneledger.operators.lanes import (
    LANE_TERM_COLUMNS,
    SET,
    is_valid_edit,
    parse_lane_rates,
)
from laneledger.operators.pricing import (
    CHARGE_COLUMNS,
    with_charges,
    with_earned_tier,
    with_rate,
)
from laneledger.operators.reshaping import stack
from laneledger.operators.volumes import with_region
from laneledger.sources.tables import read_shipments, read_table, read_terms
from laneledger.terms import PricingTerms
from laneledger.workspace import materialize

# Number of bins covering the time range from the first edit to the last.
_RANGE_JOIN_BINS = 32


def price_as_of_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each parcel using the lane rates in effect when it was created."""
    edits = read_table(spark, data_dir, "lane_rate_edits")
    priced = price_with_edits(
        read_shipments(spark, data_dir), read_terms(spark, data_dir), edits
    )
    return priced.select("row_id", "edit_id", "pricing_region", *CHARGE_COLUMNS)


def price_with_edits(
    parcels: DataFrame, terms: PricingTerms, edits: DataFrame
) -> DataFrame:
    """Price like ``price_parcels``, overriding each parcel's lane rates with the effective edit.

    A ``set`` replaces the lane's rate rows with that edit's single row; a ``delete`` removes them.
    """
    valid_edits = edits.filter(is_valid_edit())
    set_edits = (
        valid_edits.filter(col("edit_type") == SET)
        .select(*LANE_KEYS, *LANE_TERM_COLUMNS, "edit_id")
        .distinct()
    )
    rate_versions = stack(
        [
            terms.lane_rates.select(*LANE_KEYS, *LANE_TERM_COLUMNS).dropna(
                subset=LANE_KEYS
            ),
            set_edits,
        ]
    )
    lanes = broadcast_if_small(
        parse_lane_rates(rate_versions, ["edit_id"]), [terms.lane_rates, edits]
    )

    mapped = with_region(with_billed_weight(parcels, terms.policy), terms.region_map)
    joined = null_safe_join(
        with_effective_edit(mapped, valid_edits), lanes, [*LANE_KEYS, "edit_id"], "left"
    )
    rated = with_rate(with_earned_tier(joined, batch_tiers(parcels, terms)))
    return with_charges(rated, terms.policy)


def with_effective_edit(parcels: DataFrame, edits: DataFrame) -> DataFrame:
    """Add the ``edit_id`` of the lane's latest edit as of ``created_at``, or null if none exists.

    Each edit is valid until the next. Its validity interval is exploded into every time bin it
    overlaps, so the range join compares a parcel only with the edits in its own bin rather than
    with the lane's full history.
    """
    start = col("span_start")
    end = col("span_end")
    created_at = col("created_at")
    effective_epoch = _epoch_seconds(col("effective_at"))
    min_epoch, max_epoch = (
        edits.agg(F.min(effective_epoch), F.max(effective_epoch)).fillna(0).first()
    )
    bin_width = (max_epoch - min_epoch) // _RANGE_JOIN_BINS + 1

    def get_time_bin(timestamp: Column) -> Column:
        """Return the bin index, capped at the last bin. A null (open end) maps to the last bin."""
        return least(
            integer_divide(_epoch_seconds(timestamp) - min_epoch, bin_width),
            lit(_RANGE_JOIN_BINS),
        )

    intervals = materialize(
        edits.groupBy(*LANE_KEYS, col("effective_at").alias("span_start"))
        .agg(F.max("edit_id").alias("edit_id"))
        .withColumn(
            "span_end", lead(start).over(Window.partitionBy(*LANE_KEYS).orderBy(start))
        )
        .withColumn(
            "span_era", explode(sequence(get_time_bin(start), get_time_bin(end)))
        )
        .withColumnsRenamed({name: f"span_{name}" for name in LANE_KEYS})
    )
    join_conditions = [
        *(col(name) == col(f"span_{name}") for name in LANE_KEYS),
        get_time_bin(created_at) == col("span_era"),
        start <= created_at,
        end.isNull() | (created_at < end),
    ]
    joined = parcels.join(broadcast_if_small(intervals), join_conditions, "left")
    return joined.select(*parcels.columns, "edit_id")


def _epoch_seconds(timestamp: Column) -> Column:
    return (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")
