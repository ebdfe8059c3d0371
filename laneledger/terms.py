"""The commercial terms under which parcels are priced."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

# Regions with a dedicated export folder.
EXPORT_REGIONS = (
    "Greater Jakarta",
    "West Java",
    "Central Java",
    "East Java",
    "Bali",
    "Sumatera",
    "Kalimantan",
    "Sulawesi",
    "Maluku",
    "Nusa",
    "Papua",
)

# Terminal parcel statuses.
COMPLETED = "Completed"
RETURNED = "Returned to Sender"

# The values of a lane's intra_flag. Only returns on lanes that leave the area are surcharged.
WITHIN_AREA = "Yes"
LEAVES_AREA = "No"


@dataclass(frozen=True)
class BillingPolicy:
    """Billing run settings that are not defined in a lookup table.

    Attributes:
        weight_tolerance: How far a weight may exceed a whole unit and still be rounded down.
        minimum_weight: Lower bound for rounded weights.
        round_heaviest: By default, a weight is left unchanged if its rounded value would exceed
            the batch's maximum weight. Set this to round those weights too.
        return_factor: Cost of a surcharged return, as a multiple of its base charge.
        export_regions: Regions with a dedicated export folder.
        rows_per_file: Maximum number of rows per exported file.
        few_files: Repartition by bucket before exporting, so that small input splits do not each
            write one file per bucket.
        finance_headings: Export with the original extract and workbook headers instead of the
            table column names.
        strict: Fail on parcels that cannot be priced instead of assigning a reject reason. The
            monthly run then also fails on records that cannot be parsed.
    """

    weight_tolerance: Decimal = Decimal("0.3")
    minimum_weight: int = 1
    round_heaviest: bool = False
    return_factor: Decimal = Decimal("1.25")
    export_regions: tuple[str, ...] = EXPORT_REGIONS
    rows_per_file: int = 500_000
    few_files: bool = False
    finance_headings: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        if not all(
            isinstance(n, Decimal) for n in (self.weight_tolerance, self.return_factor)
        ):
            raise TypeError(
                "weight_tolerance and return_factor must be Decimal, to stay exact"
            )
        if not 0 <= self.weight_tolerance < 1:
            raise ValueError("weight_tolerance must be at least 0 and below 1")
        if not 0 <= self.return_factor < 10 or self.return_factor != round(
            self.return_factor, 2
        ):
            raise ValueError(
                "return_factor must lie in 0.00 to 9.99, with at most two places"
            )
        if self.rows_per_file < 1:
            raise ValueError("rows_per_file must be positive")


STANDARD_POLICY = BillingPolicy()


@dataclass(frozen=True)
class PricingTerms:
    """The three lookup tables and the billing policy used to compute charges.

    Each lookup has its own region column, and consistency between them is not enforced:
    ``volume_region`` determines where a parcel is counted, ``pricing_region`` which region's tier
    applies, and ``dest_island`` where it is exported. Join keys need not be unique; a duplicate
    key bills a parcel once per match.

    Attributes:
        region_map: Mapping of ``dest`` to the ``volume_region`` it counts toward.
        volume_tiers: ``dest_island`` and ``tier_1`` to ``tier_5``, each tier's minimum count.
        lane_rates: ``origin``, ``dest``, ``rate_0`` to ``rate_5`` as strings, ``pricing_region``
            and ``intra_flag``.
    """

    region_map: DataFrame
    volume_tiers: DataFrame
    lane_rates: DataFrame
    policy: BillingPolicy = STANDARD_POLICY
