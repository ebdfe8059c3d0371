"""Input table schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable

from laneledger.functions.routing import LANE_KEYS
from laneledger.functions.tiers import THRESHOLD_COLUMNS
from laneledger.operators.lanes import LANE_TERM_COLUMNS

# Finance extract columns, as (CSV header, column name, data type after loading).
EXTRACT_LAYOUT = (
    ("Legacy Shipper ID", "shipper_id", "bigint"),
    ("Shipper Name", "shipper_name", "string"),
    ("Billing Name", "billing_name", "string"),
    ("Tracking ID", "tracking_id", "string"),
    ("Shipper Order Ref", "order_ref", "string"),
    ("Order Granular Status", "status", "string"),
    ("Customer Name", "customer_name", "string"),
    ("Delivery Type Name", "delivery_type", "string"),
    ("Delivery Type ID", "delivery_type_id", "bigint"),
    ("Service Type", "service_type", "string"),
    ("Service Level", "service_level", "string"),
    ("Parcel Size ID", "parcel_size_id", "bigint"),
    ("Billing Weight", "weight", "decimal(18,6)"),
    ("Create Time", "created_at", "timestamp_ntz"),
    ("Delivery Date", "delivery_date", "date"),
    ("From City", "origin", "string"),
    ("From Billing Zone", "from_zone", "string"),
    ("Origin Hub", "origin_hub", "string"),
    ("L1 Name", "province", "string"),
    ("L2 Name", "dest", "string"),
    ("L3 Name", "district", "string"),
    ("To Postcode", "postcode", "string"),
    ("To Billing Zone", "to_zone", "string"),
    ("Destination Hub", "dest_hub", "string"),
    ("Delivery Fee", "delivery_fee", "decimal(18,2)"),
    ("COD Value", "cod_value", "decimal(18,2)"),
    ("COD Fee", "cod_fee", "decimal(18,2)"),
    ("Insured Value", "insured_value", "decimal(18,2)"),
    ("Insurance Fee", "insurance_fee", "decimal(18,2)"),
    ("RTS Fee", "rts_fee", "decimal(18,2)"),
    ("Handling Fee", "handling_fee", "decimal(18,2)"),
    ("Total", "total_fee", "decimal(18,2)"),
    ("Script ID", "script_id", "bigint"),
    ("Script Version", "script_version", "bigint"),
    ("Last Calculated Date", "calculated_at", "timestamp_ntz"),
)
EXTRACT_HEADERS = [header for header, _, _ in EXTRACT_LAYOUT]
EXTRACT_COLUMNS = [name for _, name, _ in EXTRACT_LAYOUT]

_INGEST_METADATA_SCHEMA = (
    "row_id bigint, billing_month date, source_file string, received_at timestamp_ntz"
)
_EXTRACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for _, name, data_type in EXTRACT_LAYOUT
)
_EDIT_SCHEMA = "edit_id bigint, effective_at timestamp_ntz, edit_type string"
_THRESHOLDS_SCHEMA = ", ".join(f"{name} bigint" for name in THRESHOLD_COLUMNS)
_LANE_RATES_SCHEMA = ", ".join(
    f"{name} string" for name in (*LANE_KEYS, *LANE_TERM_COLUMNS)
)

TABLE_SCHEMAS = {
    "shipments": f"{_INGEST_METADATA_SCHEMA}, {_EXTRACT_SCHEMA}",
    "region_map": "dest string, volume_region string",
    "volume_tiers": f"dest_island string, {_THRESHOLDS_SCHEMA}",
    "lane_rates": _LANE_RATES_SCHEMA,
    "lane_rate_edits": f"{_EDIT_SCHEMA}, {_LANE_RATES_SCHEMA}",
    "billing_lines": "file_name string, line_no bigint, line_text string",
    "billing_file_arrivals": "file_name string, received_at timestamp_ntz",
    "lookup_sheets": "sheet_name string, row_no bigint, cells array<string>",
    "query_results": "result_id bigint, query_id bigint, retrieved_at timestamp_ntz, body string",
}


def build_pass_through_names(headers: Iterable[str], prefix: str) -> list[str]:
    """Build unique, prefixed snake_case column names for pass-through headers."""
    names: list[str] = []
    for header in headers:
        name = "_".join([prefix, *re.findall(r"[a-z0-9]+", header.lower())])
        while name in names:
            name += "_again"
        names.append(name)
    return names
