"""Parse the three lookup tables from the sheets of the lookup workbook.

A workbook is a DataFrame with the columns ``sheet_name``, ``row_no`` (1-based) and ``cells``
(the row's displayed cell text, from left to right).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, regexp_replace

from laneledger.errors import InputError
from laneledger.filesystem import escape_glob
from laneledger.functions.csv_cells import split_cells, strip_byte_order_mark
from laneledger.functions.numbers import parse_integer
from laneledger.functions.routing import concat_lane_key
from laneledger.functions.text import null_if_missing
from laneledger.functions.tiers import THRESHOLD_COLUMNS
from laneledger.sources.csv_lines import read_csv_folder
from laneledger.sources.layout import TABLE_SCHEMAS, build_pass_through_names
from laneledger.terms import STANDARD_POLICY, BillingPolicy, PricingTerms
from laneledger.workspace import materialize


@dataclass(frozen=True)
class SheetLayout:
    """Layout of a lookup table within its sheet.

    Attributes:
        width: Number of leading columns to read. Cells further right are scratch work.
        headers: Mapping of column name to header text, for columns located by header.
    """

    name: str
    header_row: int
    width: int
    headers: Mapping[str, str]


RATES_SHEET = SheetLayout(
    name="rates",
    header_row=2,
    width=18,
    headers={
        "origin": "Ori L2 Name",
        "dest": "Dest L2 Name",
        "rate_0": "Existing Rate",
        "rate_1": "Tier 1 Rate",
        "rate_2": "Tier 2 Rate",
        "rate_3": "Tier 3 Rate",
        "rate_4": "Tier 4 Rate",
        "rate_5": "Tier 5 Rate",
        "pricing_region": "Region Grouping for Vol Tier",
        "intra_flag": "Intra Jawo?",
    },
)
TIERS_SHEET = SheetLayout(
    name="tiers",
    header_row=1,
    width=11,
    headers={
        "dest_island": "Dest Island",
        "tier_1": "Tier 1",
        "tier_2": "Tier 2",
        "tier_3": "Tier 3",
        "tier_4": "Tier 4",
        "tier_5": "Tier 5",
    },
)
REGIONS_SHEET = SheetLayout(name="regions", header_row=1, width=11, headers={})

# The regions sheet is read by 0-based column position, regardless of its headers.
REGION_POSITIONS = {"dest": 9, "volume_region": 10}


def read_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read a workbook from a ``.parquet`` table, or from a folder with one CSV file per sheet."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS["lookup_sheets"]).parquet(
            escape_glob(path)
        )
    lines = read_csv_folder(spark, path)
    headers = lines.headers.withColumn(
        "line_text", strip_byte_order_mark(col("line_text"))
    )
    return materialize(
        headers.unionByName(lines.records).select(
            regexp_replace("file_name", r"\.csv\z", "").alias("sheet_name"),
            col("line_no").alias("row_no"),
            split_cells(col("line_text")).alias("cells"),
        )
    )


def parse_terms(
    workbook: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> PricingTerms:
    """Build ``PricingTerms`` from the workbook's three lookup tables."""
    return PricingTerms(
        region_map=extract_region_map(workbook),
        volume_tiers=extract_volume_tiers(workbook).drop("row_no"),
        lane_rates=extract_lane_rates(workbook).drop("row_no"),
        policy=policy,
    )


def extract_lane_rates(workbook: DataFrame) -> DataFrame:
    """Return all rows of the rates sheet as raw strings, filling missing cells with ``''``."""
    positions = _get_column_positions(
        get_sheet_header(workbook, RATES_SHEET), RATES_SHEET
    )
    columns = (
        coalesce(_cell_at(pos), lit("")).alias(name) for name, pos in positions.items()
    )
    lanes = get_sheet_body(workbook, RATES_SHEET).select("row_no", *columns)
    return lanes.withColumn("lane_key", concat_lane_key())


def extract_volume_tiers(workbook: DataFrame) -> DataFrame:
    """Return the typed tiers sheet rows, passing extra columns through as ``sheet_<header>``."""
    header = get_sheet_header(workbook, TIERS_SHEET)
    positions = _get_column_positions(header, TIERS_SHEET)
    extra_positions = [
        pos for pos in range(len(header)) if pos not in positions.values()
    ]
    positions |= zip(
        build_pass_through_names((header[pos] for pos in extra_positions), "sheet"),
        extra_positions,
    )
    thresholds = {name: parse_integer(col(name)) for name in THRESHOLD_COLUMNS}
    return select_cell_values(
        get_sheet_body(workbook, TIERS_SHEET), positions
    ).withColumns(thresholds)


def extract_region_map(workbook: DataFrame) -> DataFrame:
    """Return the distinct (destination, volume region) pairs in the regions sheet."""
    return extract_region_rows(workbook).drop("row_no").distinct()


def extract_region_rows(workbook: DataFrame) -> DataFrame:
    """Return the destination and volume region of each regions sheet row (one per district)."""
    get_sheet_header(workbook, REGIONS_SHEET)
    return select_cell_values(get_sheet_body(workbook, REGIONS_SHEET), REGION_POSITIONS)


def get_sheet_header(workbook: DataFrame, sheet: SheetLayout) -> list[str]:
    """Return the first ``sheet.width`` header cells, raising ``InputError`` if there are fewer."""
    header_row = (
        _rows(workbook, sheet).filter(col("row_no") == sheet.header_row).first()
    )
    cells = header_row["cells"] if header_row else []
    if len(cells) < sheet.width:
        raise InputError(
            f"Row {sheet.header_row} of sheet '{sheet.name}' must be a header of at least "
            f"{sheet.width} cells, but has {len(cells)}"
        )
    return [cell or "" for cell in cells[: sheet.width]]


def get_sheet_body(workbook: DataFrame, sheet: SheetLayout) -> DataFrame:
    """Return the rows below a sheet's header."""
    return _rows(workbook, sheet).filter(col("row_no") > sheet.header_row)


def select_cell_values(
    sheet_rows: DataFrame, positions: Mapping[str, int]
) -> DataFrame:
    """Select the cells at ``positions`` as named columns, converting missing values to null."""
    columns = (
        null_if_missing(_cell_at(pos)).alias(name) for name, pos in positions.items()
    )
    return sheet_rows.select("row_no", *columns)


def _rows(workbook: DataFrame, sheet: SheetLayout) -> DataFrame:
    return workbook.filter(col("sheet_name") == sheet.name)


def _cell_at(position: int) -> Column:
    return get("cells", position)


def _get_column_positions(header: list[str], sheet: SheetLayout) -> dict[str, int]:
    if missing := [text for text in sheet.headers.values() if text not in header]:
        raise InputError(
            f"The first {sheet.width} columns of sheet '{sheet.name}' lack {missing}"
        )
    return {name: header.index(text) for name, text in sheet.headers.items()}
