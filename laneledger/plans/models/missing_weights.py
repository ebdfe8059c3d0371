"""Weight imputation for parcels that would otherwise go uncharged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, ln, when

from laneledger.operators.months import get_latest_month
from laneledger.operators.peers import compute_peer_stats, with_peer_stats
from laneledger.sources.tables import read_shipments
from laneledger.terms import STANDARD_POLICY

# Fees are binned on a log scale; each bin spans an increase of about 28%.
_FEE_BINS_PER_LOG_UNIT = 4


def impute_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weights from earlier months, with the latest month as a holdout set."""
    parcels = read_shipments(spark, data_dir)
    month = col("billing_month")
    latest_month = get_latest_month(parcels)
    has_valid_weight = col("weight").isNotNull() & (col("weight") > 0)
    estimated = estimate_weights(
        parcels.filter(~has_valid_weight | (month == latest_month)),
        examples=parcels.filter(month < latest_month),
    )
    row_role = when(has_valid_weight, "check").otherwise("imputed").alias("row_role")
    return estimated.select("row_id", row_role, "weight", "estimated_weight")


def estimate_weights(parcels: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``estimated_weight``: the median weight of the closest peer group in ``examples``.

    Peers share a size class and, given enough samples, a list fee bin and route. Falls back
    to the minimum weight when there are no examples.
    """
    peer_keys = [
        col("parcel_size_id"),
        floor(ln("delivery_fee") * _FEE_BINS_PER_LOG_UNIT),
        col("to_zone"),
        col("from_zone"),
    ]
    peer_stats = compute_peer_stats(examples, col("weight"), peer_keys)
    with_stats = with_peer_stats(parcels, peer_stats, peer_keys, "peers")
    estimate = coalesce("peers.median", lit(STANDARD_POLICY.minimum_weight))
    return with_stats.select(*parcels.columns, estimate.alias("estimated_weight"))
