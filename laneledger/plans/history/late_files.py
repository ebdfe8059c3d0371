"""Reprice closed months when late files arrive and compute the billing adjustments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, date_add, lit, trunc, when

from laneledger.functions.charges import billed_amount
from laneledger.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    subtract_amounts,
    sum_or_zero,
)
from laneledger.functions.weights import fully_rounded, round_within_batch
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.months import (
    list_billing_months,
    filter_by_months,
    compute_month_fingerprints,
)
from laneledger.operators.pricing import CHARGE_COLUMNS, price_parcels
from laneledger.operators.reshaping import stack
from laneledger.operators.tariffs import (
    amount_at_tariff,
    compute_lane_tariffs,
    with_tariff,
)
from laneledger.sinks.versioned import PendingVersion, VersionedStore
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import BillingPolicy, PricingTerms
from laneledger.workspace import resolve_output_path

# A billing month closes at the start of this day of the following month.
CLOSING_DAY = 4

# Columns that can affect a row's price or that describe the row in an adjustment.
_FACT_COLUMNS = ["row_id", "tracking_id", "status", "weight", "origin", "dest"]
_PARCEL_KEYS = ["row_id", "billing_month", "is_late"]

_RUNS_SCHEMA = "billing_month date, fingerprint bigint, received_until timestamp_ntz, heaviest decimal(18,6)"


def reprice_after_late_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close each month with its on-time rows, add late-arriving rows, and return the adjustments."""
    parcels = read_shipments(spark, data_dir)
    terms = read_terms(spark, data_dir)
    ledger = VersionedStore(spark, resolve_output_path(spark, output_dir, "ledger"))
    if ledger.next_version() == 0:
        close_months(parcels.filter(~is_late()), terms, ledger)
    return reprice_months(parcels, terms, ledger)


def is_late() -> Column:
    """Return whether the row arrived after its billing month closed."""
    next_month = add_months(trunc("billing_month", "month"), 1)
    return col("received_at").cast("date") >= date_add(next_month, CLOSING_DAY - 1)


def close_months(
    parcels: DataFrame, terms: PricingTerms, ledger: VersionedStore
) -> None:
    """Write the initial pricing run for each month in ``parcels`` to the ledger."""
    with ledger.step() as step:
        _store_run(parcels, terms, step)


def reprice_months(
    parcels: DataFrame, terms: PricingTerms, ledger: VersionedStore
) -> DataFrame:
    """Reprice changed months and return the adjustments against the ledger.

    Late rows can change a tier or the rounding limit, so on-time parcels are adjusted too. The
    new priced rows and adjustments are committed atomically, and a rerun produces no adjustments.

    For months with append-only changes, each parcel's old and new amounts are derived from the
    two runs' tariffs, which avoids shuffling parcels. Only months whose existing rows were
    modified are compared row by row.
    """
    old_runs = ledger.latest_months("runs", _RUNS_SCHEMA)
    old_fingerprints = old_runs.select("billing_month", "fingerprint")
    changed_months = list_billing_months(
        compute_month_fingerprints(parcels, _FACT_COLUMNS).subtract(old_fingerprints)
    )
    parcels_to_reprice = filter_by_months(parcels, changed_months)
    existing_rows = parcels_to_reprice.join(
        broadcast_if_small(old_runs), "billing_month"
    ).filter(_was_in_run())
    restated_months = list_billing_months(
        filter_by_months(old_fingerprints, changed_months).subtract(
            compute_month_fingerprints(existing_rows, _FACT_COLUMNS)
        )
    )
    with ledger.step() as step:
        new_runs, tariffs, priced = _store_run(parcels_to_reprice, terms, step)
        old_tariffs = filter_by_months(
            ledger.latest_months("tariffs", tariffs.schema), changed_months
        )
        append_only = filter_by_months(
            parcels, [month for month in changed_months if month not in restated_months]
        )
        append_only = _with_amount(
            append_only, "first_amount", old_runs, old_tariffs, terms.policy
        )
        append_only = _with_amount(
            append_only, "final_amount", new_runs, tariffs, terms.policy
        )
        old_priced = ledger.latest_months("priced", priced.schema)
        restated = _compare_parcel_amounts(
            filter_by_months(old_priced, restated_months),
            filter_by_months(priced, restated_months),
        )
        amounts = restated.union(
            append_only.withColumn("is_late", is_late()).select(*restated.columns)
        )
        first_amount = col("first_amount")
        final_amount = col("final_amount")
        adjustments = amounts.withColumn(
            "adjustment", subtract_amounts(final_amount, first_amount)
        )
        return step.write(
            "adjustments", adjustments.filter(first_amount != final_amount)
        )


def _store_run(
    parcels: DataFrame, terms: PricingTerms, step: PendingVersion
) -> list[DataFrame]:
    """Write each month's run metadata, tariffs and priced rows."""
    run_aggregates = [
        F.max("received_at").alias("received_until"),
        F.max("weight").alias("heaviest"),
    ]
    tariffs = compute_lane_tariffs(parcels, terms, monthly=True)
    priced = price_parcels(parcels, terms, monthly=True).withColumn(
        "is_late", is_late()
    )
    tables = {
        "runs": compute_month_fingerprints(parcels, _FACT_COLUMNS, run_aggregates),
        "tariffs": tariffs.select(
            "billing_month", "origin", "dest", "returned", "unit_price"
        ),
        "priced": priced.select(*_PARCEL_KEYS, *CHARGE_COLUMNS),
    }
    return [
        step.write(name, df, partition_by=["billing_month"])
        for name, df in tables.items()
    ]


def _was_in_run() -> Column:
    return col("received_at") <= col("received_until")


def _with_amount(
    parcels: DataFrame,
    output_column: str,
    runs: DataFrame,
    tariffs: DataFrame,
    policy: BillingPolicy,
) -> DataFrame:
    """Add the amount a run charged for each parcel, or 0 if the parcel was not in that run."""
    weight = col("weight")
    batch_rounded_weight = round_within_batch(weight, col("heaviest"), policy)
    billed_weight = (
        fully_rounded(weight, policy) if policy.round_heaviest else batch_rounded_weight
    )
    joined = parcels.join(broadcast_if_small(runs), "billing_month", "left")
    rated = with_tariff(
        joined.withColumn("billed_weight", billed_weight), tariffs, monthly=True
    )
    amount = coalesce(when(_was_in_run(), amount_at_tariff()), lit(0))
    return rated.select(*parcels.columns, amount.alias(output_column))


def _compare_parcel_amounts(old_priced: DataFrame, new_priced: DataFrame) -> DataFrame:
    runs = {"first_amount": old_priced, "final_amount": new_priced}
    return (
        stack(
            priced.select(*_PARCEL_KEYS, billed_amount().alias(name))
            for name, priced in runs.items()
        )
        .groupBy(*_PARCEL_KEYS)
        .agg(*(sum_or_zero(name, AMOUNT_TOTAL_TYPE).alias(name) for name in runs))
    )
