"""Small tables with many edge cases. All data, including the corrupt records, is synthetic.

Values are drawn from short lists so that nulls, ties, duplicate keys and boundary values often
occur together.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from laneledger.functions.charges import FEE_COLUMNS
from laneledger.sources.layout import EXTRACT_HEADERS
from laneledger.sources.workbook import RATES_SHEET, TIERS_SHEET
from tests.support.tables import (
    APRIL,
    FEBRUARY,
    JANUARY,
    make_lane,
    make_volume_tier_row,
)

ORIGINS = ["A", "AB", "Ubud", "Solo"]
DESTS = ["C", "BC", "Ubud", "Solo", "Straße", "🌸 Bay", "A"]
MISSPELLED_PLACES = ["ubud", "Solo\N{NO-BREAK SPACE}", " Ubd", "STRASSE", "🌸 Bays"]
EDGE_CASE_PLACES = [None, "", " ", *MISSPELLED_PLACES, "Far Away"]
REGIONS = [
    "Bali",
    "Bali",
    "West Java",
    "Papua",
    "Outer Isles",
    "Nusa",
    "blank",
    "bali",
    "",
    None,
]
STATUSES = 3 * ["Completed", "Returned to Sender"] + [
    " returned to sender ",
    "Lost",
    "  ",
    None,
]
WEIGHTS = [
    "-2",
    "0",
    "0.25",
    "1.25",
    "1.3",
    "1.300001",
    "1.4",
    "2.2",
    "2.3",
    "3.35",
    "5.3",
]
MAX_WEIGHT_BY_MONTH = {JANUARY: "5.812345", FEBRUARY: "6.7", APRIL: "7.300001"}
RATES = 6 * ["9,001", "12,500", "7"] + [" 900 ", "+1,2", "-500", "0", "999,999,999,999"]
INVALID_RATES = [None, "", "tbd", "12.500", "1234567890123", "9\n", "\t9", "٩"]
FEES = [None, Decimal("0"), Decimal("9001"), Decimal("12500.55"), Decimal("-3.01")]
NAMES = [
    None,
    "",
    'Ann "Q", c/o\nBo',
    " padded ",
    "back\\slash",
    '"',
    "店\r\n🌸",
    "NA",
    "a,\n,b\n",
]
PAYERS = [
    None,
    "",
    "  ",
    "Acme",
    " acme ",
    "Émile",
    "émile",
    *(f"Payer {n}" for n in range(30)),
]

# Daylight saving time starts on this day in the test time zone: 02:00 jumps to 03:00.
DST_START_DAY = datetime(2025, 3, 9)
TIMESTAMPS = [
    DST_START_DAY + timedelta(days=days, hours=hours)
    for days in (-34, -33, -30, -14, -5, 0, 14, 30, 37, 38)
    for hours in (0, 2.5, 3)
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    return {
        "shipments": _generate_shipments(rng),
        "region_map": _generate_region_map(rng),
        "volume_tiers": _generate_volume_tiers(rng),
        "lane_rates": [_random_lane(rng) for _ in range(50)],
        "lane_rate_edits": _generate_rate_edits(rng),
        "billing_lines": _generate_billing_lines(rng),
        "lookup_sheets": make_sheet_headers() + _generate_sheet_data_rows(rng),
        "query_results": _generate_answers(rng),
    }


def make_sheet_headers() -> list[dict]:
    """Build a header-only workbook with duplicate headers inside and outside the cropped range."""
    rate_headers = [
        "No",
        *RATES_SHEET.headers.values(),
        "Existing Rate",
        *"abcdef",
        "Tier 1 Rate",
    ]
    tier_headers = [
        "Note",
        *TIERS_SHEET.headers.values(),
        "Tier 1",
        "",
        "note",
        "Tier",
        "Tier 2",
    ]
    rows = [
        ("rates", 1, ["Banner"]),
        ("rates", 2, rate_headers),
        ("tiers", 1, tier_headers),
    ]
    return [
        _make_sheet_row(*row)
        for row in [*rows, ("regions", 1, 11 * ["x"]), ("Rates", 2, [])]
    ]


def _random_place(rng: Random, common_places: list[str]) -> str | None:
    return rng.choice(common_places if rng.random() < 0.85 else EDGE_CASE_PLACES)


def _random_tracking_id(rng: Random) -> str | None:
    number = rng.randrange(60)
    return rng.choice(
        6 * [f"T{number}"] + ["T0", "T0", f" t{number}", "ŧ1", "Ŧ1", "", None]
    )


def _generate_shipments(rng: Random) -> list[dict]:
    rows = []
    for row_id in sorted(rng.sample(range(-1_000, 10**15), 500)):
        month = rng.choice(list(MAX_WEIGHT_BY_MONTH))
        weight = rng.choice([*WEIGHTS, MAX_WEIGHT_BY_MONTH[month], None])
        shipper_id = rng.choice([None, 7, 7, rng.randrange(-5, 200), rng.randrange(5)])
        extract_row = {
            "shipper_id": shipper_id,
            "billing_name": rng.choice(PAYERS) if rng.random() < 0.3 else None,
            "tracking_id": _random_tracking_id(rng),
            "status": rng.choice(STATUSES),
            "customer_name": rng.choice(NAMES),
            "service_level": rng.choice(["Standard", "Express", None]),
            "parcel_size_id": rng.choice([0, 1, 2, None]),
            "weight": weight and Decimal(weight),
            "created_at": rng.choice([*TIMESTAMPS, None, None, None]),
            "delivery_date": rng.choice([date(2025, 3, 8), date(2025, 3, 9), None]),
            "origin": _random_place(rng, ORIGINS),
            "dest": _random_place(rng, DESTS[:3] if month == FEBRUARY else DESTS),
            "from_zone": rng.choice(["Z1", "Z1", "Z2", None]),
            "to_zone": rng.choice(5 * ["Z1"] + [f"Z{rng.randrange(9)}", None]),
            "calculated_at": rng.choice([*TIMESTAMPS[15:18], None]),
            **{
                name: rng.choice(FEES)
                for name in (*FEE_COLUMNS, "total_fee", "cod_value")
            },
        }
        load_metadata = {
            "row_id": row_id,
            "billing_month": month,
            "source_file": f"{month}_{rng.randrange(3)}.csv",
            "received_at": rng.choice(TIMESTAMPS),
        }
        is_resent = rows and rng.random() < 0.1
        rows.append((rng.choice(rows) if is_resent else extract_row) | load_metadata)
    duplicate = {
        "tracking_id": "twin",
        "billing_month": date(2024, 11, 1),
        "weight": Decimal("-0.5"),
    }
    return rows + [rows[0] | duplicate | {"row_id": -2_000 - n} for n in range(2)]


def _generate_region_map(rng: Random) -> list[dict]:
    pairs = [(dest, rng.choice(REGIONS[:6])) for dest in [*DESTS[:-1], None]]
    pairs += [(_random_place(rng, DESTS[:-1]), rng.choice(REGIONS)) for _ in range(5)]
    return [
        {"dest": dest, "volume_region": region}
        for dest, region in 2 * pairs + [("", None)]
    ]


def _generate_volume_tiers(rng: Random) -> list[dict]:
    def sample_thresholds() -> list[int]:
        return sorted(rng.sample(range(1, 150), 5))

    edge_cases = [rng.choice([None, 0, -4, 20, 20, 45, 70]) for _ in range(5)]
    rows = [
        make_volume_tier_row(name, *sample_thresholds())
        for name in ("Bali", "Bali", "Outer Isles", "Unused", "")
    ]
    return [
        *rows,
        rows[2],
        make_volume_tier_row("West Java", *edge_cases),
        make_volume_tier_row(None, *sample_thresholds()),
        {},
    ]


def _random_lane(rng: Random) -> dict:
    rates = [
        rng.choice(RATES if rng.random() < 0.85 else INVALID_RATES) for _ in range(6)
    ]
    intra_flag = rng.choice(["No", "No", "No", "Yes", "Yes", "no", "", None])
    return make_lane(
        _random_place(rng, ORIGINS),
        _random_place(rng, DESTS),
        rates,
        rng.choice(REGIONS),
        intra_flag,
    )


def _generate_rate_edits(rng: Random) -> list[dict]:
    edit_types = ["set", "set", "set", "delete", "SET"]
    edits = [
        _random_lane(rng)
        | {"edit_id": edit_id, "effective_at": rng.choice(TIMESTAMPS[9:21])}
        | {"edit_type": rng.choice(edit_types)}
        for edit_id in rng.sample(range(-20, 500), 70)
    ]
    return edits + edits[:9]


def _format_csv_line(cells: list[str], quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def _random_billing_record(rng: Random, header: list[str]) -> list[str]:
    edge_case_weights = [
        " 2.5 ",
        "+.5",
        "3.",
        "0.1234565",
        "1,5",
        "2 kg",
        "1e2",
        "9" * 13,
        "N/A",
        ".",
    ]
    edge_case_times = [
        "2025-02-30 10:00:00",
        "2025-03-09T04:00:00",
        "2025-03-09",
        "2025-03-09 24:00:00",
    ]
    values = {
        "Tracking ID": rng.choice([_random_tracking_id(rng), f"N{rng.randrange(20)}"]),
        "Order Granular Status": rng.choice(STATUSES),
        "Billing Weight": rng.choice(2 * WEIGHTS + edge_case_weights),
        "From City": _random_place(rng, ORIGINS),
        "L2 Name": _random_place(rng, DESTS),
        "Customer Name": rng.choice(NAMES),
        "Create Time": rng.choice([*map(str, TIMESTAMPS), *edge_case_times]),
        "Delivery Date": rng.choice(
            ["2025-03-10", "2025-02-30", "2025-3-1", *edge_case_times]
        ),
        "Delivery Fee": rng.choice(["9001", "12500.555", *edge_case_weights]),
        "Last Calculated Date": rng.choice(
            [*map(str, TIMESTAMPS[14:20]), *edge_case_times]
        ),
    }
    cells = [
        values.get(name, rng.choice(["007", "null", "x"])) or "" for name in header
    ]
    blanks = len(header) * [""]
    edge_case_records = [
        cells[:20],
        [*cells, ""],
        [],
        blanks,
        [*blanks, ""],
        [*blanks[1:], "z"],
        ["nan"],
    ]
    return cells if rng.random() < 0.75 else rng.choice(edge_case_records)


def _generate_billing_lines(rng: Random) -> list[dict]:
    headers_by_file = {
        "plain.csv": EXTRACT_HEADERS,
        "quoted [1] +é%20.csv": EXTRACT_HEADERS,
        "shuffled.csv": rng.sample(EXTRACT_HEADERS, 35),
        "narrow.csv": EXTRACT_HEADERS[3:22],
        "wide.csv": ["Two\nlines, quoted", "Tracking ID", *EXTRACT_HEADERS, "Cropped"],
        "extra.csv": [*EXTRACT_HEADERS, "status", "Cropped"],
        "old/nested.csv": EXTRACT_HEADERS,
        "upper.CSV": EXTRACT_HEADERS,
    }
    files = {
        name: [
            _format_csv_line(cells, quote_all="quoted" in name)
            for cells in [
                header,
                *(_random_billing_record(rng, header) for _ in range(40)),
            ]
        ]
        for name, header in headers_by_file.items()
    }
    header_line, *data_lines = files["plain.csv"]
    files |= {
        "copy.csv": [header_line, *data_lines],
        "copy.txt": [header_line, *data_lines],
        "reversed.csv": [header_line, *reversed(data_lines)],
        "marked.csv": [
            "\N{BYTE ORDER MARK}" + _format_csv_line(EXTRACT_HEADERS, True),
            *data_lines[:5],
        ],
        "header_only.csv": [header_line],
    }
    return [
        {
            "file_name": name,
            "line_no": line_no * (3 if name == "copy.txt" else 1),
            "line_text": text,
        }
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_sheet_row(sheet_name: str, row_no: int, cells: list[str | None]) -> dict:
    return {"sheet_name": sheet_name, "row_no": row_no, "cells": cells}


def _generate_sheet_data_rows(rng: Random) -> list[dict]:
    def format_threshold(threshold: int | None) -> str:
        invalid_values = ["tbd", "", "1" * 19]
        return rng.choice(
            invalid_values if threshold is None else [f" {threshold} ", f"{threshold},"]
        )

    widths = [4, 12, 12, 12]
    rates = [
        ["", *_random_lane(rng).values(), "1"][: rng.choice(widths)] for _ in range(50)
    ]
    tiers = [
        [
            "NA",
            row.pop("dest_island", "#N/A"),
            *map(format_threshold, row.values()),
            "1",
        ]
        for row in _generate_volume_tiers(rng)
    ]
    regions = [[*"abcdefghi", *row.values()] for row in _generate_region_map(rng)] + [
        [],
        11 * ["n/a"],
    ]
    sheets = {"rates": (3, rates), "tiers": (2, tiers), "regions": (2, regions)}
    return [
        _make_sheet_row(name, row_no, cells)
        for name, (first_row_no, rows) in sheets.items()
        for row_no, cells in enumerate(rows, start=first_row_no)
    ]


def _generate_answers(rng: Random) -> list[dict]:
    def random_result_row() -> object:
        edge_case_weights = [
            "3.5",
            "2 kg",
            5e-7,
            1.0000005,
            4,
            1e13,
            True,
            None,
            [1],
            {"a": 1},
        ]
        fields = {
            "tracking_id": rng.choice(
                [_random_tracking_id(rng), _random_tracking_id(rng), "new", 7]
            ),
            "status": rng.choice([*STATUSES, True, ["Lost"]]),
            "weight": rng.choice([*map(float, WEIGHTS), *edge_case_weights]),
            "dest": rng.choice([*DESTS, *NAMES]),
            "Status": "ignored",
        }
        sampled_fields = dict(rng.sample(list(fields.items()), rng.choice([4, 5, 5])))
        return rng.choice(12 * [sampled_fields] + [None, 3, "text", [sampled_fields]])

    def make_body(rows: object) -> str:
        indent = rng.choice([None, 2])
        return json.dumps({"query_result": {"data": {"rows": rows}}}, indent=indent)

    valid = make_body([{"tracking_id": "only in damaged answers"}])
    malformed = [
        None,
        "",
        "null",
        "<html>",
        valid[:-1],
        f"{valid} x",
        f"{valid},1",
        f"{valid}]",
    ]
    without_rows = [
        f"[{valid}]",
        make_body([]),
        make_body(None),
        make_body("[{}]"),
        make_body({"a": 1}),
        "{}",
    ]
    bodies = (
        [make_body([random_result_row() for _ in range(6)]) for _ in range(40)]
        + malformed
        + without_rows
    )
    responses = [
        {
            "result_id": result_id,
            "query_id": 1,
            "retrieved_at": rng.choice(TIMESTAMPS),
            "body": body,
        }
        for result_id, body in enumerate(bodies)
    ]
    return responses + responses[:5]
