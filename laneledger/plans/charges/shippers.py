"""Shipper invoices and billing reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from laneledger.functions.charges import is_charged, surcharge
from laneledger.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    BASE_TOTAL_TYPE,
    FEE_TOTAL_TYPE,
    subtract_amounts,
    add_amounts,
    sum_or_zero,
)
from laneledger.operators.batches import with_billed_weight
from laneledger.operators.joins import null_safe_join
from laneledger.operators.pricing import price_parcels
from laneledger.operators.tariffs import (
    amount_at_tariff,
    compute_lane_tariffs,
    with_tariff,
)
from laneledger.sinks.tables import overwrite_months
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import PricingTerms
from laneledger.workspace import resolve_output_path

_INVOICE_KEYS = ["billing_month", "shipper_id"]


def shipper_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one invoice per shipper and month, overwriting those months' partitions."""
    invoices = build_invoices(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )
    return overwrite_months(
        invoices, resolve_output_path(spark, output_dir, "invoices")
    )


def build_invoices(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Aggregate priced rows by month and shipper. Only ``amount_due`` is rounded."""
    base_total = col("base_total")
    surcharge_total = col("surcharge_total")
    charges = (
        price_parcels(parcels, terms, monthly=True)
        .groupBy(*_INVOICE_KEYS)
        .agg(
            count_if(is_charged()).alias("charged_rows"),
            count_if(~is_charged()).alias("uncharged_rows"),
            sum_or_zero("base_charge", BASE_TOTAL_TYPE).alias("base_total"),
            sum_or_zero(surcharge(), AMOUNT_TOTAL_TYPE).alias("surcharge_total"),
        )
        .withColumn(
            "amount_due",
            F.round(add_amounts(base_total, surcharge_total), 2).cast(FEE_TOTAL_TYPE),
        )
    )
    return null_safe_join(_get_invoice_payers(parcels), charges, _INVOICE_KEYS)


def _get_invoice_payers(parcels: DataFrame) -> DataFrame:
    """Return each invoice's last non-null billing name (by ``row_id``) and its parcel count."""
    order_key = when(col("billing_name").isNotNull(), col("last_row_id"))
    return (
        parcels.groupBy(*_INVOICE_KEYS, "billing_name")
        .agg(F.max("row_id").alias("last_row_id"), count("*").alias("parcels"))
        .groupBy(*_INVOICE_KEYS)
        .agg(
            max_by("billing_name", order_key).alias("billing_name"),
            F.sum("parcels").alias("parcels"),
        )
    )


def billed_vs_repriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile originally billed fees against tiered charges to compute each shipper's credit."""
    return compute_shipper_credits(
        read_shipments(spark, data_dir), read_terms(spark, data_dir)
    )


def compute_shipper_credits(parcels: DataFrame, terms: PricingTerms) -> DataFrame:
    """Compute each shipper's credit. Parcels missing a delivery fee or a charge count as ``skipped``."""
    billed = col("billed")
    repriced = col("repriced")
    is_comparable = billed.isNotNull() & repriced.isNotNull()
    return (
        with_tariff(
            with_billed_weight(parcels, terms.policy),
            compute_lane_tariffs(parcels, terms),
        )
        .withColumn("billed", col("delivery_fee") + coalesce("rts_fee", lit(0)))
        .withColumn("repriced", amount_at_tariff())
        .groupBy("shipper_id")
        .agg(
            count_if(is_comparable).alias("compared"),
            count_if(~is_comparable).alias("skipped"),
            count_if(billed > repriced).alias("overbilled"),
            count_if(billed < repriced).alias("underbilled"),
            sum_or_zero(when(is_comparable, billed), FEE_TOTAL_TYPE).alias(
                "billed_total"
            ),
            sum_or_zero(when(is_comparable, repriced), AMOUNT_TOTAL_TYPE).alias(
                "repriced_total"
            ),
        )
        .withColumn(
            "credit_due", subtract_amounts(col("billed_total"), col("repriced_total"))
        )
    )
