"""Lane rate history (SCD Type 2), with a parcel count for each version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, when

from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.joins import null_safe_join
from laneledger.operators.lanes import LANE_TERM_COLUMNS, SET, is_valid_edit
from laneledger.operators.latest import get_max_row_per_key
from laneledger.operators.reshaping import stack
from laneledger.plans.charges.dated_rates import with_effective_edit
from laneledger.sources.tables import read_shipments, read_table


def lane_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each lane rate version with its validity interval and the number of parcels created in it."""
    rates, edits = (
        read_table(spark, data_dir, name) for name in ("lane_rates", "lane_rate_edits")
    )
    return build_rate_versions(rates, edits, read_shipments(spark, data_dir))


def build_rate_versions(
    lane_rates: DataFrame, edits: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Return one row per ``initial`` lane row and per edit. The highest ``edit_id`` wins timestamp ties.

    Validity intervals are half-open, ``[valid_from, valid_to)``, and null means unbounded.
    Parcels with a null ``created_at`` count toward the initial rows.
    """
    valid_edits = edits.filter(is_valid_edit())
    lane_window = Window.partitionBy(*LANE_KEYS).orderBy("effective_at")
    edited = get_max_row_per_key(
        valid_edits,
        [*LANE_KEYS, "effective_at"],
        ["edit_id"],
        ["edit_type", *LANE_TERM_COLUMNS],
    )
    edited = edited.select(
        *LANE_KEYS,
        col("edit_type").alias("kind"),
        "edit_id",
        col("effective_at").alias("valid_from"),
        lead("effective_at").over(lane_window).alias("valid_to"),
        *(
            when(col("edit_type") == SET, col(name)).alias(name)
            for name in LANE_TERM_COLUMNS
        ),
    )
    first_edits = valid_edits.groupBy(*LANE_KEYS).agg(
        F.min("effective_at").alias("valid_to")
    )
    initial = lane_rates.select(
        *LANE_KEYS, *LANE_TERM_COLUMNS, lit("initial").alias("kind")
    )
    versions = stack(
        [edited, initial.dropna(subset=LANE_KEYS).join(first_edits, LANE_KEYS, "left")]
    )
    version_keys = [*LANE_KEYS, "edit_id"]
    parcels_with_edit = with_effective_edit(
        parcels.select(*LANE_KEYS, "created_at"), valid_edits
    )
    parcel_counts = parcels_with_edit.groupBy(*version_keys).agg(
        count("*").alias("parcel_rows")
    )
    return null_safe_join(versions, parcel_counts, version_keys, "left").fillna(
        0, ["parcel_rows"]
    )
