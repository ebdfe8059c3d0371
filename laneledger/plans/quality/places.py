"""Suggested corrections for misspelled place names that cause lane lookups to fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, upper

from laneledger.functions.routing import LANE_KEYS
from laneledger.functions.text import is_empty
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.lanes import count_rows_per_lane
from laneledger.operators.spelling import find_fuzzy_matches
from laneledger.sources.tables import read_shipments, read_table
from laneledger.workspace import materialize

_SPACE_CHARS = " \N{NO-BREAK SPACE}"


def suggest_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known city for each origin or destination missing from the lane rates."""
    lane_rates = read_table(spark, data_dir, "lane_rates")
    return place_suggestions(read_shipments(spark, data_dir), lane_rates)


def place_suggestions(
    parcels: DataFrame, lane_rates: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return one row per ``side`` and unknown name. Edit distance ignores case and outer spaces."""
    known_places = (
        lane_rates.unpivot([], LANE_KEYS, "side", "place_name")
        .filter(~is_empty(col("place_name")))
        .distinct()
    )
    unknown_places = materialize(
        count_rows_per_lane(parcels, "parcel_rows")
        .unpivot("parcel_rows", LANE_KEYS, "side", "place_name")
        .dropna(subset="place_name")
        .join(
            broadcast_if_small(known_places, [lane_rates]),
            ["side", "place_name"],
            "left_anti",
        )
        .groupBy("side", "place_name")
        .agg(F.sum("parcel_rows").alias("parcel_rows"))
        .withColumn("text", _normalize_place_name())
    )
    candidates = known_places.select(
        "side",
        _normalize_place_name().alias("text"),
        col("place_name").alias("suggestion"),
    )
    best_matches = find_fuzzy_matches(unknown_places, candidates, ["side"], max_edits)
    return unknown_places.join(best_matches, ["side", "text"], "left").select(
        "side", "place_name", "parcel_rows", "suggestion", "distance"
    )


def _normalize_place_name() -> Column:
    return upper(btrim("place_name", lit(_SPACE_CHARS)))
