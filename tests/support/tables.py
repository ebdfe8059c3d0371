"""Builders for small input tables. Columns omitted from a row default to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laneledger.functions.tiers import RATE_COLUMNS, THRESHOLD_COLUMNS
from laneledger.sources.layout import TABLE_SCHEMAS

JANUARY, FEBRUARY, APRIL = (date(2025, month, 1) for month in (1, 2, 4))


def make_shipments(*rows: Mapping) -> list[dict]:
    """Add sequential row IDs and default load metadata to extract rows."""
    metadata = {
        "billing_month": JANUARY,
        "source_file": "a.csv",
        "received_at": datetime(2025, 1, 9),
    }
    return [
        {"row_id": row_id, **metadata, **row}
        for row_id, row in enumerate(rows, start=1)
    ]


def make_parcel(
    tracking_id: str | None, weight: str | None, dest: str | None, **overrides
) -> dict:
    """Build an extract row that defaults to a completed delivery from Jakarta."""
    decimal_weight = None if weight is None else Decimal(weight)
    defaults = {"origin": "Jakarta", "status": "Completed"}
    return {
        **defaults,
        "tracking_id": tracking_id,
        "weight": decimal_weight,
        "dest": dest,
        **overrides,
    }


def make_lane(origin, dest, rates: Sequence, region="Bali", intra_flag="No") -> dict:
    """Build a ``lane_rates`` row."""
    pricing_fields = {"pricing_region": region, "intra_flag": intra_flag}
    return {
        "origin": origin,
        "dest": dest,
        **dict(zip(RATE_COLUMNS, rates)),
        **pricing_fields,
    }


def make_volume_tier_row(region: str | None, *thresholds: int | None) -> dict:
    """Build a ``volume_tiers`` row."""
    return {"dest_island": region, **dict(zip(THRESHOLD_COLUMNS, thresholds))}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the input table ``name``."""
    return pa.Table.from_pylist(list(rows), _arrow_schema(name))


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_files(
    folder: Path, files: Mapping[str, Sequence[str]], line_ending: str = "\n"
) -> str:
    """Write text files from a mapping of file name to lines."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(folder)


def group_lines_by_file(billing_lines: Iterable[Mapping]) -> dict[str, list[str]]:
    """Group the text in ``billing_lines`` by file name, ordered by line number."""
    files: dict[str, list[str]] = {}
    for row in sorted(billing_lines, key=lambda row: row["line_no"]):
        files.setdefault(row["file_name"], []).append(row["line_text"])
    return files


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
