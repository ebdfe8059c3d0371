"""End-to-end monthly re-pricing pipeline, from raw files to the regional export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, nullif, to_json

from laneledger.functions.charges import is_rejected
from laneledger.operators.batches import with_billed_weight
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.pricing import apply_pricing_terms, require_all_priced
from laneledger.operators.profiling import profile_tables
from laneledger.plans.billing.export import (
    control_totals,
    require_complete_export,
    write_export,
)
from laneledger.plans.billing.pricing import publish_tier_report
from laneledger.plans.intake.billing_folder import (
    ingest_folder,
    require_empty_quarantine,
)
from laneledger.sinks.csv_files import write_report
from laneledger.sinks.tables import write_table
from laneledger.sources.workbook import read_workbook, parse_terms
from laneledger.terms import STANDARD_POLICY, BillingPolicy, PricingTerms

_INPUT_ORDER = ["file_name", "line_no"]


def run_monthly_billing(
    spark: SparkSession,
    input_dir: str,
    workbook: str,
    output_dir: str,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Re-price the parcels in a directory of CSV files as one batch and return the control totals.

    Outputs are written under ``output_dir`` in this order: ``extract``,
    ``quarantined_records``, ``input_profile``, ``tier_report``, ``unpriced_parcels``, ``export``
    and ``control_totals``. Each is overwritten, so an interrupted run is safe to retry.
    Columns outside the extract schema are exported as JSON in ``other_columns``.

    Args:
        input_dir: The directory of billing CSV files.
        workbook: The lookup workbook, in either format supported by ``read_workbook``.

    Raises:
        InputError: No CSV file is found, a sheet has an unexpected layout, or the policy is
            strict and a record is quarantined. Nothing is exported.
        UnpricedParcelsError: The policy is strict and a parcel has no rate. Nothing is exported.
        ControlTotalError: The exported files do not contain every priced row exactly once.
    """
    terms = parse_terms(read_workbook(spark, workbook), policy)
    parcels = ingest_folder(spark, input_dir, output_dir)
    _write_input_profile(parcels, terms, f"{output_dir}/input_profile")
    tiers = publish_tier_report(parcels, terms, f"{output_dir}/tier_report")

    priced = apply_pricing_terms(
        with_billed_weight(parcels, policy), terms, broadcast_if_small(tiers)
    )
    rejected = priced.filter(is_rejected()).select(*parcels.columns, "reject_reason")
    unpriced = write_table(rejected, f"{output_dir}/unpriced_parcels")
    if policy.strict:
        require_all_priced(unpriced)
        require_empty_quarantine(spark, output_dir)

    observation = Observation()
    other_columns_json = nullif(to_json("other_columns"), lit("{}"))
    priced = priced.withColumn("other_columns", other_columns_json).observe(
        observation, count("*").alias("rows")
    )
    exported = write_export(priced, f"{output_dir}/export", _INPUT_ORDER, policy)
    bucket_totals = control_totals(exported, policy)
    totals = write_report(
        bucket_totals, f"{output_dir}/control_totals", order=["bucket"]
    )
    require_complete_export(totals, observation.get["rows"])
    return totals.drop("file_count", "largest_file_rows")


def _write_input_profile(parcels: DataFrame, terms: PricingTerms, path: str) -> None:
    inputs = {
        "extract": parcels,
        "region_map": terms.region_map,
        "volume_tiers": terms.volume_tiers,
        "lane_rates": terms.lane_rates,
    }
    write_report(profile_tables(inputs), path, order=["table_name", "column_no"])
