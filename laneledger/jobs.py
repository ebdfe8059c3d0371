"""Re-export all jobs that run on a directory of loaded tables."""

from laneledger.plans.billing.controls import profile_columns, reconcile_counts
from laneledger.plans.billing.delivery import deliver_finance_files
from laneledger.plans.billing.export import (
    assign_chunks,
    export_billing,
    export_in_chunks,
)
from laneledger.plans.billing.pricing import price_shipments, region_tiers, round_weight
from laneledger.plans.charges.cleanups import (
    mended_places_impact,
    repeated_statements_impact,
)
from laneledger.plans.charges.dated_rates import price_as_of_creation
from laneledger.plans.charges.graduated import graduated_tier_charges
from laneledger.plans.charges.revenue import (
    charge_change_breakdown,
    charge_rollup,
    return_surcharge_by_lane,
    top_lanes_per_region,
)
from laneledger.plans.charges.scenarios import (
    charges_at_every_tier,
    new_workbook_impact,
    rounding_tolerance_impact,
)
from laneledger.plans.charges.shippers import billed_vs_repriced, shipper_invoices
from laneledger.plans.history.backfill import backfill_monthly_billing
from laneledger.plans.history.late_files import reprice_after_late_files
from laneledger.plans.history.parcels import (
    merge_billing_folder,
    upsert_recalculated_parcels,
)
from laneledger.plans.history.rate_versions import lane_rate_history
from laneledger.plans.history.rates import apply_lane_rate_edits, merge_rate_sheet
from laneledger.plans.intake.lookup_sheets import (
    load_lane_rate_sheet,
    load_region_map_sheet,
    load_volume_tier_sheet,
)
from laneledger.plans.intake.new_month import load_billing_month
from laneledger.plans.intake.operations import json_result_rows, parameterized_query
from laneledger.plans.models.anomalies import billing_anomalies
from laneledger.plans.models.missing_weights import impute_missing_weights
from laneledger.plans.models.return_risk import return_risk_model
from laneledger.plans.models.segments import shipper_segments
from laneledger.plans.models.tariffs import (
    estimate_missing_lane_rates,
    fit_billed_tariff,
)
from laneledger.plans.models.volume_forecast import forecast_month_end_volume
from laneledger.plans.networks.accounts import shipper_account_groups
from laneledger.plans.networks.relays import cheapest_relay_rates
from laneledger.plans.quality.drift import new_month_drift
from laneledger.plans.quality.extract import (
    duplicate_tracking_ids,
    reconcile_with_query_results,
    validate_shipments,
)
from laneledger.plans.quality.files import billing_file_audit
from laneledger.plans.quality.lookups import (
    lane_coverage,
    lane_key_collisions,
    uncounted_parcels,
    validate_lane_rates,
    validate_region_lookups,
)
from laneledger.plans.quality.places import suggest_place_names
from laneledger.plans.quality.pricing_faults import (
    lookup_fanout_audit,
    region_disagreement,
    unpriced_lanes,
)
from laneledger.plans.quality.sampling import audit_sample
from laneledger.plans.stages.charging import (
    base_charge,
    conditional_update,
    derive_column,
    filter_complement,
    filter_range,
    filter_surcharged_returns,
    join_lane_rates,
    join_tier_back,
    lane_key,
    max_weight,
    parse_rate,
    pick_tier_rate,
    return_charge,
    strip_thousands,
    union_split_branches,
)
from laneledger.plans.stages.counting import (
    assign_tier,
    count_by_region,
    distinct_mapping,
    join_region,
    join_thresholds,
    rename_column,
    select_by_name,
    sort_tier_report,
    write_tier_report,
)
from laneledger.plans.stages.reading import (
    drop_blank_rows,
    promote_header,
    scan_lookup_text,
    scan_lookup_typed,
    select_by_position,
    select_leading_columns,
    union_by_name,
)
from laneledger.plans.stages.routing import (
    bucket_label,
    count_by_bucket,
    filter_missing_region,
    filter_region,
    join_suffix_collisions,
    order_returns_first,
    write_by_region,
    write_row_capped,
)
from laneledger.plans.summaries.sketches import (
    approx_distinct_volume,
    approx_heavy_shipper_lanes,
)
from laneledger.plans.summaries.weights import (
    approx_weight_quantiles,
    weight_bands,
    weight_bunching_by_shipper,
)
from laneledger.plans.tiers.margins import (
    next_tier_gap,
    shipper_concentration,
    tier_count_sensitivity,
)
from laneledger.plans.tiers.timeline import (
    daily_region_volume,
    tier_crossing_dates,
    tier_movement_by_month,
)
from laneledger.streaming.arrivals import (
    stream_daily_destination_volume,
    stream_dedup_parcels,
)
from laneledger.streaming.charges import (
    stream_month_to_date_charges,
    stream_provisional_charges,
)
from laneledger.streaming.disputes import stream_weight_disputes
from laneledger.streaming.tiers import stream_region_tiers, stream_tier_alerts

__all__ = [
    # Billing run
    "profile_columns",
    "reconcile_counts",
    "export_billing",
    "assign_chunks",
    "export_in_chunks",
    "deliver_finance_files",
    "region_tiers",
    "price_shipments",
    "round_weight",
    # Raw data ingestion
    "load_lane_rate_sheet",
    "load_volume_tier_sheet",
    "load_region_map_sheet",
    "load_billing_month",
    "parameterized_query",
    "json_result_rows",
    # Backfills, upserts and history
    "backfill_monthly_billing",
    "reprice_after_late_files",
    "upsert_recalculated_parcels",
    "merge_billing_folder",
    "merge_rate_sheet",
    "apply_lane_rate_edits",
    "lane_rate_history",
    # Data quality
    "validate_shipments",
    "duplicate_tracking_ids",
    "reconcile_with_query_results",
    "billing_file_audit",
    "new_month_drift",
    "validate_lane_rates",
    "validate_region_lookups",
    "uncounted_parcels",
    "lane_coverage",
    "lane_key_collisions",
    "suggest_place_names",
    "unpriced_lanes",
    "lookup_fanout_audit",
    "region_disagreement",
    "audit_sample",
    # Volumes and tiers
    "next_tier_gap",
    "tier_count_sensitivity",
    "shipper_concentration",
    "tier_crossing_dates",
    "tier_movement_by_month",
    "daily_region_volume",
    # Charges
    "mended_places_impact",
    "repeated_statements_impact",
    "price_as_of_creation",
    "graduated_tier_charges",
    "charge_rollup",
    "top_lanes_per_region",
    "return_surcharge_by_lane",
    "charge_change_breakdown",
    "charges_at_every_tier",
    "rounding_tolerance_impact",
    "new_workbook_impact",
    "shipper_invoices",
    "billed_vs_repriced",
    # Summaries
    "approx_distinct_volume",
    "approx_heavy_shipper_lanes",
    "weight_bands",
    "weight_bunching_by_shipper",
    "approx_weight_quantiles",
    # Graph analysis
    "shipper_account_groups",
    "cheapest_relay_rates",
    # Models
    "billing_anomalies",
    "impute_missing_weights",
    "return_risk_model",
    "shipper_segments",
    "estimate_missing_lane_rates",
    "fit_billed_tariff",
    "forecast_month_end_volume",
    # Streaming
    "stream_dedup_parcels",
    "stream_daily_destination_volume",
    "stream_provisional_charges",
    "stream_month_to_date_charges",
    "stream_weight_disputes",
    "stream_region_tiers",
    "stream_tier_alerts",
    # Individual stages of the billing run
    "lane_key",
    "join_lane_rates",
    "join_tier_back",
    "pick_tier_rate",
    "strip_thousands",
    "parse_rate",
    "max_weight",
    "filter_range",
    "conditional_update",
    "base_charge",
    "return_charge",
    "derive_column",
    "filter_surcharged_returns",
    "filter_complement",
    "union_split_branches",
    "select_by_name",
    "distinct_mapping",
    "join_region",
    "count_by_region",
    "join_thresholds",
    "assign_tier",
    "sort_tier_report",
    "rename_column",
    "write_tier_report",
    "promote_header",
    "drop_blank_rows",
    "select_leading_columns",
    "union_by_name",
    "scan_lookup_typed",
    "scan_lookup_text",
    "select_by_position",
    "join_suffix_collisions",
    "bucket_label",
    "filter_region",
    "filter_missing_region",
    "count_by_bucket",
    "order_returns_first",
    "write_by_region",
    "write_row_capped",
]
