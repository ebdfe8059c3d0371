"""Tests for loading the lookup workbook."""

import csv

import pytest

from laneledger import jobs
from laneledger.errors import InputError
from laneledger.sources.workbook import read_workbook, parse_terms
from tests.support.awkward import make_sheet_headers
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import make_dataframe, read_rows


def make_sheets_with_modified_header(spark, sheet, row_no, transform):
    rows = [
        (
            row | {"cells": transform(row["cells"])}
            if (row["sheet_name"], row["row_no"]) == (sheet, row_no)
            else row
        )
        for row in make_sheet_headers()
    ]
    return make_dataframe(spark, "lookup_sheets", rows)


@pytest.mark.parametrize(
    ("sheet", "row_no", "width"),
    [("rates", 2, 18), ("tiers", 1, 11), ("regions", 1, 11)],
)
def test_rejects_header_with_too_few_columns(spark, sheet, row_no, width):
    with pytest.raises(InputError, match=f"'{sheet}'.*at least {width}"):
        parse_terms(
            make_sheets_with_modified_header(
                spark, sheet, row_no, lambda cells: cells[: width - 1]
            )
        )


@pytest.mark.parametrize(
    ("sheet", "row_no", "header"), [("rates", 2, "Tier 1 Rate"), ("tiers", 1, "Tier 2")]
)
def test_scratch_column_does_not_replace_missing_required_column(
    spark, sheet, row_no, header
):
    def clear_first_match(cells):
        return [
            cell if index != cells.index(header) else ""
            for index, cell in enumerate(cells)
        ]

    with pytest.raises(InputError, match=header):
        parse_terms(
            make_sheets_with_modified_header(spark, sheet, row_no, clear_first_match)
        )


def test_rejects_workbook_with_missing_sheets(spark):
    with pytest.raises(InputError):
        parse_terms(make_dataframe(spark, "lookup_sheets", []))


def test_stored_tiers_preserve_extra_sheet_columns(spark, awkward_dir, tmp_path):
    returned_df = jobs.load_volume_tier_sheet(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "volume_tiers.parquet"))
    extra_columns = [
        "sheet_note",
        "sheet_tier_1",
        "sheet",
        "sheet_note_again",
        "sheet_tier",
    ]
    assert stored_df.columns == returned_df.columns + extra_columns


def test_sheets_exported_as_csv_give_the_same_lookups(spark, sample_dir, tmp_path):
    rows = sorted(read_rows(sample_dir, "lookup_sheets"), key=lambda row: row["row_no"])
    for sheet in ("rates", "tiers", "regions"):
        with open(tmp_path / f"{sheet}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                row["cells"] for row in rows if row["sheet_name"] == sheet
            )
    csv_terms = parse_terms(read_workbook(spark, str(tmp_path)))
    parquet_terms = parse_terms(
        read_workbook(spark, f"{sample_dir}/lookup_sheets.parquet")
    )
    for lookup in ("region_map", "volume_tiers", "lane_rates"):
        assert collect_sorted_rows(getattr(csv_terms, lookup)) == collect_sorted_rows(
            getattr(parquet_terms, lookup)
        )
