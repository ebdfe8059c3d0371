"""Sync stored lane rates with full rate sheet snapshots and incremental edits."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, when

from laneledger.functions.routing import LANE_KEYS, has_origin_and_dest
from laneledger.operators.lanes import (
    DELETE,
    LANE_TERM_COLUMNS,
    is_valid_edit,
    with_lane_parcel_count,
)
from laneledger.operators.latest import get_max_row_per_key
from laneledger.operators.reshaping import stack
from laneledger.sinks.versioned import VersionedStore
from laneledger.sources.layout import TABLE_SCHEMAS
from laneledger.sources.tables import read_shipments, read_table
from laneledger.sources.workbook import extract_lane_rates
from laneledger.workspace import resolve_output_path


def merge_rate_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored rates with the sheet and return each lane's change type and parcel count."""
    store = VersionedStore(
        spark, resolve_output_path(spark, output_dir, "rate_editions")
    )
    init_rates(store, read_table(spark, data_dir, "lane_rates"))
    changes = merge_rate_snapshot(
        store, extract_lane_rates(read_table(spark, data_dir, "lookup_sheets"))
    )
    return with_lane_parcel_count(changes, read_shipments(spark, data_dir))


def init_rates(store: VersionedStore, lane_rates: DataFrame) -> None:
    """Seed an empty store with the initial lane rates. Do nothing if it is already initialized."""
    if store.next_version() == 0:
        with store.step() as step:
            step.write("lane_rates", lane_rates)


def merge_rate_snapshot(store: VersionedStore, snapshot: DataFrame) -> DataFrame:
    """Replace the stored rates with ``snapshot`` and return the per-lane diff.

    Rows are compared as strings. A lane is ``unchanged`` only if its set of distinct rows is the same.
    """
    old_rates = _normalize_snapshot(
        store.snapshot("lane_rates", TABLE_SCHEMAS["lane_rates"])
    )
    with store.step() as step:
        new_rates = step.write("lane_rates", _normalize_snapshot(snapshot).distinct())
        return step.write("changes", _diff_lanes(old_rates, new_rates))


def _normalize_snapshot(lane_rates: DataFrame) -> DataFrame:
    return (
        lane_rates.select(*LANE_KEYS, *LANE_TERM_COLUMNS)
        .filter(has_origin_and_dest())
        .fillna("")
    )


def _diff_lanes(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    is_new = col("is_new")
    outcome = (
        when(col("old_rows") == 0, "inserted")
        .when(col("new_rows") == 0, "deleted")
        .when(col("all_in_both"), "unchanged")
        .otherwise("updated")
    )
    return (
        stack(
            [
                old_rates.withColumn("is_new", lit(False)),
                new_rates.withColumn("is_new", lit(True)),
            ]
        )
        .groupBy(*LANE_KEYS, *LANE_TERM_COLUMNS)
        .agg(bool_or(~is_new).alias("in_old"), bool_or(is_new).alias("in_new"))
        .groupBy(*LANE_KEYS)
        .agg(
            count_if("in_old").alias("old_rows"),
            count_if("in_new").alias("new_rows"),
            bool_and(col("in_old") & col("in_new")).alias("all_in_both"),
        )
        .select(*LANE_KEYS, outcome.alias("outcome"), "old_rows", "new_rows")
    )


def apply_lane_rate_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Merge the edit log into the stored rates in batches and return the current rates."""
    store = VersionedStore(
        spark, resolve_output_path(spark, output_dir, "edited_rates")
    )
    init_rates(store, read_table(spark, data_dir, "lane_rates"))
    for batch in _split_edits_into_batches(
        read_table(spark, data_dir, "lane_rate_edits"), batches
    ):
        merge_edits(store, batch)
    return read_current_rates(store)


def merge_edits(store: VersionedStore, edits: DataFrame) -> None:
    """Apply a batch of edits and quarantine the invalid ones. Batches may arrive out of order.

    Each edited lane is stored as its latest edit, with deletes kept as tombstones. A late-arriving
    older edit is therefore ignored and cannot restore a deleted lane.
    """
    stored = store.snapshot("lane_rates", TABLE_SCHEMAS["lane_rate_edits"])
    was_edited = col("edit_id").isNotNull()
    candidate_edits = stack([stored.filter(was_edited), edits.filter(is_valid_edit())])
    latest_edits = get_max_row_per_key(
        candidate_edits,
        LANE_KEYS,
        ["effective_at", "edit_id"],
        ["edit_type", *LANE_TERM_COLUMNS],
    )
    unedited_rates = stored.filter(~was_edited).join(
        latest_edits, LANE_KEYS, "left_anti"
    )
    with store.step() as step:
        step.write("lane_rates", stack([unedited_rates, latest_edits]))
        step.write("ignored_edits", edits.filter(~is_valid_edit()))


def read_current_rates(store: VersionedStore) -> DataFrame:
    """Return the active lane rates, each with the ``edit_id`` that set it, if any."""
    stored = store.snapshot("lane_rates", TABLE_SCHEMAS["lane_rate_edits"])
    active_rates = stored.filter(~col("edit_type").eqNullSafe(DELETE))
    return active_rates.select(*LANE_KEYS, *LANE_TERM_COLUMNS, "edit_id")


def _split_edits_into_batches(edits: DataFrame, num_batches: int) -> list[DataFrame]:
    min_id, max_id = edits.agg(F.min("edit_id"), F.max("edit_id")).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id + 1 - min_id) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return [
        edits.filter(col("edit_id").between(low, high - 1))
        for low, high in pairwise(boundaries)
    ]
