"""Backfill billing history, pricing each month as an independent batch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from laneledger.filesystem import list_entry_names, touch
from laneledger.functions.numbers import AMOUNT_TOTAL_TYPE, BASE_TOTAL_TYPE, sum_or_zero
from laneledger.functions.routing import assign_bucket
from laneledger.operators.batches import batch_tiers
from laneledger.operators.months import list_billing_months, filter_by_months
from laneledger.operators.pricing import price_parcels
from laneledger.plans.billing.pricing import PRICED_COLUMNS
from laneledger.sinks.tables import overwrite_months
from laneledger.sinks.versioned import VersionedStore
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import PricingTerms
from laneledger.workspace import resolve_output_path


def backfill_monthly_billing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price all billing months into a month-partitioned table and return totals by month and bucket."""
    output_path = resolve_output_path(spark, output_dir, "monthly_billing")
    stored = backfill(
        read_shipments(spark, data_dir), read_terms(spark, data_dir), output_path
    )
    return stored.groupBy("billing_month", "bucket").agg(
        count("*").alias("row_count"),
        sum_or_zero("base_charge", BASE_TOTAL_TYPE).alias("base_total"),
        sum_or_zero("return_charge", AMOUNT_TOTAL_TYPE).alias("return_total"),
    )


def backfill(
    parcels: DataFrame, terms: PricingTerms, output_path: str, months_per_pass: int = 6
) -> DataFrame:
    """Overwrite every month in ``parcels`` in chunks and return the stored priced rows.

    After an interrupted backfill, the next run resumes by skipping the completed months.
    """
    spark = parcels.sparkSession
    run_store = VersionedStore(spark, f"{output_path}/_backfills")
    with run_store.step() as run:
        checkpoint_dir = f"{run_store.folder}/{run.version}"
        completed_months = list_entry_names(spark, checkpoint_dir)
        pending_months = [
            month
            for month in list_billing_months(parcels)
            if str(month) not in completed_months
        ]
        for start in range(0, max(len(pending_months), 1), months_per_pass):
            months = pending_months[start : start + months_per_pass]
            stored = replace_months(parcels, terms, output_path, months)
            for month in months:
                touch(spark, f"{checkpoint_dir}/{month}")
    return stored


def replace_months(
    parcels: DataFrame, terms: PricingTerms, output_path: str, months: Sequence[date]
) -> DataFrame:
    """Overwrite the given months in ``tier_report`` and ``priced``, and return all of ``priced``."""
    selected_parcels = filter_by_months(parcels, months)
    tiers = batch_tiers(selected_parcels, terms, monthly=True)
    priced = price_parcels(selected_parcels, terms, monthly=True, tiers=tiers)

    # Add a placeholder row for a month with no parcels in any region, to overwrite its stale partition.
    calendar = parcels.sparkSession.tvf.explode(lit(list(months)).cast("array<date>"))
    report = calendar.toDF("billing_month").join(tiers, "billing_month", "left")
    overwrite_months(report, f"{output_path}/tier_report")

    bucket = assign_bucket(terms.policy).alias("bucket")
    return overwrite_months(
        priced.select("billing_month", *PRICED_COLUMNS, bucket), f"{output_path}/priced"
    )
