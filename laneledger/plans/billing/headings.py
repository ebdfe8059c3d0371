"""Column headers for the files delivered to finance."""

from __future__ import annotations

from collections.abc import Mapping

from laneledger.operators.lanes import LANE_TERM_COLUMNS
from laneledger.sources.layout import EXTRACT_COLUMNS, EXTRACT_HEADERS
from laneledger.sources.workbook import RATES_SHEET, TIERS_SHEET
from laneledger.terms import BillingPolicy

# Maps internal column names to finance's headers.
FINANCE_HEADERS = {
    **dict(zip(EXTRACT_COLUMNS, EXTRACT_HEADERS)),
    **{name: RATES_SHEET.headers[name] for name in LANE_TERM_COLUMNS},
    **TIERS_SHEET.headers,
    # Finance validates that Billing Weight * rate = charge, so this must be the rounded weight.
    "billed_weight": "Billing Weight",
    "weight": "unrounded_weight",
    "volume_region": "Region Group for Vol Tier",
    "volume_region_x": "Region Group for Vol Tier_x",
    "volume_region_y": "Region Group for Vol Tier_y",
    "parcel_count": "Count TRID",
    "tier_label": "Set",
    "base_charge": "weight_x_rate",
    "return_charge": "weight_x_rate_rts",
}


def get_header_overrides(policy: BillingPolicy) -> Mapping[str, str]:
    """Return the policy's column-to-header mapping. Unmapped columns keep their names."""
    return FINANCE_HEADERS if policy.finance_headings else {}
