"""Samples of priced parcels for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    lit,
    log2,
    md5,
    row_number,
    substring,
)

from laneledger.operators.batches import with_billed_weight
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.tariffs import (
    amount_at_tariff,
    compute_lane_tariffs,
    with_tariff,
)
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import PricingTerms
from laneledger.workspace import materialize

_BANDS_PER_DOUBLING = 4


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of priced parcels, stratified by region, for manual review."""
    return draw_sample(read_shipments(spark, data_dir), read_terms(spark, data_dir))


def draw_sample(
    parcels: DataFrame, terms: PricingTerms, size: int = 50, seed: str = "audit"
) -> DataFrame:
    """Return the first ``size`` charged parcels per region, ordered by a seeded hash of ``row_id``.

    A smaller sample is a prefix of a larger one. Parcels are counted by hash band to prune the
    bands outside the sample, so only about ``size`` parcels per region need to be ranked.
    """
    tariffs = compute_lane_tariffs(parcels, terms, per=["pricing_region"]).dropna(
        subset="unit_price"
    )
    charged_parcels = with_tariff(
        with_billed_weight(parcels, terms.policy), tariffs
    ).filter(col("unit_price").isNotNull() & col("weight").isNotNull())
    row_hash = md5(concat_ws(":", lit(seed), "row_id"))
    log_hash = log2(conv(substring(row_hash, 1, 13), 16, 10).cast("double") + 1)
    banded_parcels = charged_parcels.withColumn(
        "band", floor(log_hash * _BANDS_PER_DOUBLING)
    )
    region_window = Window.partitionBy("pricing_region")
    candidate_bands = materialize(
        banded_parcels.groupBy("pricing_region", "band")
        .count()
        .withColumn("region_parcels", F.sum("count").over(region_window))
        .withColumn(
            "before", F.sum("count").over(region_window.orderBy("band")) - col("count")
        )
        .filter(col("before") < size)
    )
    return (
        banded_parcels.join(
            broadcast_if_small(candidate_bands), ["pricing_region", "band"]
        )
        .withColumn(
            "draw_no", row_number().over(region_window.orderBy(row_hash, "row_id"))
        )
        .filter(col("draw_no") <= size)
        .withColumn("amount", amount_at_tariff())
        .select("pricing_region", "draw_no", "row_id", "amount", "region_parcels")
    )
