"""Compute a batch's volume tiers and price its parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from laneledger.functions.weights import fully_rounded
from laneledger.operators.batches import with_billed_weight
from laneledger.operators.pricing import CHARGE_COLUMNS, price_parcels
from laneledger.operators.volumes import earned_tiers
from laneledger.plans.billing.headings import get_header_overrides
from laneledger.sinks.csv_files import write_report
from laneledger.sources.tables import read_shipments, read_terms
from laneledger.terms import STANDARD_POLICY, BillingPolicy, PricingTerms
from laneledger.workspace import materialize, resolve_output_path

TIER_REPORT_ORDER = ("volume_region", "tier")

PRICED_COLUMNS = (
    "row_id",
    "tracking_id",
    "status",
    "origin",
    "dest",
    "weight",
    "volume_region",
    "pricing_region",
    "intra_flag",
    "dest_island",
    *CHARGE_COLUMNS,
)


def region_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count parcels per region and write a report of each region's volume tier."""
    parcels = read_shipments(spark, data_dir)
    terms = read_terms(spark, data_dir)
    return publish_tier_report(
        parcels, terms, resolve_output_path(spark, output_dir, "tier_report")
    )


def publish_tier_report(
    parcels: DataFrame, terms: PricingTerms, path: str
) -> DataFrame:
    """Write the tier report as CSV sorted by region; return it materialized to avoid recounting."""
    tiers = materialize(earned_tiers(parcels, terms))
    write_report(tiers, path, TIER_REPORT_ORDER, get_header_overrides(terms.policy))
    return tiers


def price_shipments(
    spark: SparkSession, data_dir: str, *, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Price all shipments as one batch."""
    return load_priced_shipments(spark, data_dir, policy).select(*PRICED_COLUMNS)


def load_priced_shipments(
    spark: SparkSession, data_dir: str, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Read and price the batch, keeping all extract and lookup columns."""
    return price_parcels(
        read_shipments(spark, data_dir), read_terms(spark, data_dir, policy)
    )


def round_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round every weight and flag the heaviest parcels, which batch pricing leaves unrounded."""
    return compare_weight_rounding(read_shipments(spark, data_dir))


def compare_weight_rounding(
    parcels: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compare ``billed_weight`` with the band-rounded weight and flag mismatches as ``escaped``."""
    return (
        with_billed_weight(parcels.select("row_id", "weight"), policy)
        .withColumn("fully_rounded", fully_rounded(col("weight"), policy))
        .withColumn("escaped", ~col("billed_weight").eqNullSafe(col("fully_rounded")))
    )
