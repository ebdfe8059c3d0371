"""Compute one amount per parcel, regardless of how many lookup rows match it.

Aggregating priced rows by parcel would shuffle every parcel. Since all parcels on a lane match
the same lookup rows, the matches are pre-aggregated per lane into a tariff per unit of weight,
which is then multiplied by each parcel's billed weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit

from laneledger.functions.charges import billed_amount, is_rejected, is_return
from laneledger.functions.numbers import AMOUNT_TOTAL_TYPE
from laneledger.functions.routing import LANE_KEYS
from laneledger.operators.batches import batch_keys
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.months import billing_months_array
from laneledger.operators.pricing import apply_pricing_terms
from laneledger.operators.volumes import earned_tiers
from laneledger.terms import COMPLETED, RETURNED, PricingTerms
from laneledger.workspace import materialize

# Precision is limited so that multiplying by a weight preserves all eight decimal places.
_UNIT_PRICE_TYPE = "decimal(18,2)"


def compute_lane_tariffs(
    parcels: DataFrame,
    terms: PricingTerms,
    *,
    monthly: bool = False,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute the price per unit of weight on each rated lane, for returns and non-returns.

    Args:
        per: Additional grouping columns from the priced rows, such as ``pricing_region``.

    Returns:
        Aggregates per batch, lane and ``returned``: ``unit_price`` (the sum over all matches),
        their ``lowest_price`` and ``highest_price``, the ``output_rows`` count, and
        ``any_rejected``.
    """
    batch_cols = batch_keys(monthly)
    unit_parcels = (
        terms.lane_rates.select(*LANE_KEYS)
        .distinct()
        .withColumn("status", explode(lit([RETURNED, COMPLETED])))
        .withColumn("billed_weight", lit(1))
    )
    if monthly:
        with_months = unit_parcels.withColumn(
            "billing_month", billing_months_array(parcels)
        )
        unit_parcels = with_months.withColumn("billing_month", explode("billing_month"))
    priced = apply_pricing_terms(
        unit_parcels, terms, earned_tiers(parcels, terms, batch_cols), monthly=monthly
    )
    return priced.groupBy(
        *batch_cols, *LANE_KEYS, is_return().alias("returned"), *per
    ).agg(
        F.sum(billed_amount()).cast(_UNIT_PRICE_TYPE).alias("unit_price"),
        F.min(billed_amount()).cast(_UNIT_PRICE_TYPE).alias("lowest_price"),
        F.max(billed_amount()).cast(_UNIT_PRICE_TYPE).alias("highest_price"),
        count("*").alias("output_rows"),
        bool_or(is_rejected()).alias("any_rejected"),
    )


def with_tariff(
    parcels: DataFrame, tariffs: DataFrame, *, monthly: bool = False
) -> DataFrame:
    """Left join parcels to the output of ``compute_lane_tariffs``; unmatched lanes get nulls."""
    join_keys = [*batch_keys(monthly), *LANE_KEYS, "returned"]
    tariff_lookup = broadcast_if_small(materialize(tariffs))
    return parcels.withColumn("returned", is_return()).join(
        tariff_lookup, join_keys, "left"
    )


def amount_at_tariff(price_col: str = "unit_price") -> Column:
    """Return ``billed_weight`` times the tariff price, or null if either is missing."""
    return (col("billed_weight") * col(price_col)).cast(AMOUNT_TOTAL_TYPE)
