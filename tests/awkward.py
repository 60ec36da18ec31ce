"""Generate random landed tables from small pools of edge-case values.

All data is synthetic, including the malformed JSON. Keys and timestamps have very low
cardinality, so ties and duplicates are common.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from itertools import product
from math import inf, nan
from random import Random

from tests.builders import FETCHED_AT, RECORD_FIELDS, JULY_START, make_sheet_snapshot

PORTFOLIO_IDS = [1, 1, 2, 3, 4, 5]
FETCH_TIMES = [FETCHED_AT - timedelta(days=days) for days in (0, 0, 1, 2, 3)]
CLAIM_IDS = [*map(str, range(95, 115)), "12", "12.0", "012", "12 ", "0", "", "é", "😀"]
PLANT_CODES = ["GP1", "GP1", "GP2", "gp1", "", None]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '""',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "\t",
    "tail\\",
    '\\"',
    "#hash",
    "null",
    "要点検",
    "😀",
    "\ufeffmark",
    '{"#text": "inside"}',
    "${x}",
    None,
]
PRICES = [
    "10",
    "10.0006",
    "10.001",
    "9.9993",
    "10.0015",
    "20.001",
    "20",
    "-0",
    "1e1",
    "+5",
    ".5",
    " 7 ",
]
INVALID_NUMBERS = [
    "",
    "N/A",
    "$5",
    "1,250",
    "NaN",
    "Infinity",
    "1e999",
    "7d",
    "0x10",
    "5\n",
    "١٢",
    None,
]
SUBPLANTS = [
    "1",
    "1",
    "1.0",
    "1.7",
    "2",
    "-0.5",
    "1e0",
    "9007199254740993",
    "1e19",
    "all",
    "",
    None,
]
DATE_TITLES = [
    "1/1/25",
    "Price 1-1-2025",
    "2.1.25",
    "3/1/25",
    "Before 12/16/24",
    "Before 12/16/24 ",
    "1/2/68",
    "1/2/69",
    "2/30/25",
    "2/30/25 or 4-1-25",
    "2/30/25 to 5/1/25",
    "6.1.25 (was 7/1/25)",
    "v1.2.25",
    "é1/2/25",
    "1/2/25_",
    "2025-04-20",
    "1/2/202",
    "1/2/0000",
    "1/2/1500",
    "a,\n8/1/25",
]
FIELD_MAPPING = [
    ("Record ID#", "Record #*"),
    ("Plant Name", "Site*"),
    ("Technology", "Technology*"),
    ("Unit Number", "Unit #*"),
    ("Actual Start Date", "Stopped On*"),
    ("Latitude", "Position (Lat.)*"),
    ("Longitude", "Position (Lon.)*"),
    ("Estimated Cost", "Est. Repair/Restart Cost*"),
    ("Total Downtime", "Downtime (hr)*"),
    ("Root Cause", "Technology*"),
    ("Plant Name", "Site (copy)*"),
    ("Owner's \\ ${policy}", "Policy's \\ ${number}"),
    ("Reported Date", "Claim / Task Name"),
]
TRACKER_TITLES = [
    *dict.fromkeys(title for _, title in FIELD_MAPPING),
    *["Accident Description", "Task Status", "Owner", "Due Date"],
]
CELL_VALUES = {
    "Plant Code": PLANT_CODES,
    "Subplant": SUBPLANTS,
    "Record #*": CLAIM_IDS + [None] * 20,
    "Claim / Task Name": ["Notify", "notify", "Inspect", "Settle", "", None],
    "Task Status": ["Complete", "Complete", "complete", "Open", None],
    "Due Date": [
        "2025-07-01",
        "2025-06-15",
        "2025-02-30",
        "2025-7-1",
        "2025-01-01 ",
        "asap",
        None,
    ],
    "Position (Lat.)*": ["0", "40.7128", "40.7128004", "40.71281", "NO_DATA", ""],
    **dict.fromkeys(DATE_TITLES, PRICES * 3 + INVALID_NUMBERS),
}
TAGS = [
    "GP1.T1.power",
    "GP1.T1.wind_speed",
    "GP1.T1.oil",
    "GP2.T1.vibration",
    "GP1.T1.POWER",
    "power",
    ".power",
    "GP1.T1.",
    'a,"b".power',
    " GP1.T1.power",
]
BASE_EPOCH_MILLIS = int(JULY_START.timestamp() * 1000)
EPOCH_MILLIS_VALUES = [
    BASE_EPOCH_MILLIS + minutes * 60_000
    for minutes in (-4000, -20, 0, 5, 10, 200, 2000, 90_000)
]
EDGE_CASE_TIMESTAMPS = [
    str(BASE_EPOCH_MILLIS),
    BASE_EPOCH_MILLIS + 0.9,
    -1.5,
    -62135596800000,
    253402300800000,
    "2025-02-03",
    "",
]
RECORD_VALUES = {
    "3": CLAIM_IDS + [12, 12.0, 100, 101, None],
    "7": EDGE_CASE_STRINGS + [5, 2.5, 3.0, True, {"#text": "rich"}, {"BR": [None]}],
    "8": PLANT_CODES,
    "16": ["Wind", "Wind", "Solar", "BESS", "Hydro", "Wind ", {"#text": "Wind"}, None],
    "18": ["T1", "T1", "T1", "", None],
    "21": EPOCH_MILLIS_VALUES * 2 + EDGE_CASE_TIMESTAMPS + [None],
    "22": EPOCH_MILLIS_VALUES + [None],
    "27": [
        216000,
        216000.01,
        160000,
        "160000.5",
        3e5,
        3e5,
        -1234.5,
        0.125,
        "$5",
        "NaN",
        {},
        None,
    ],
    "28": [720 * 3_600_000, 720 * 3_600_000 + 1, "9e9", 9e9, 0, "long", True, None],
    "30": EDGE_CASE_STRINGS + [{"#text": "blade", "BR": [None]}, {"BR": []}],
    "34": [40.7128, "40.7128", "40°N", "", None],
    "35": [-74.006, " -74 ", [1], None],
    "41": ["yes"] * 6 + ["Yes", "no", None],
    "42": [1730419200000] * 3 + [1738368000000] * 3 + [1730419199999, "soon", None],
}
ISO_TIMESTAMPS = [
    "2024-07-01T00:00:00Z",
    "2024-07-01T05:30:00+05:30",
    "2024-07-01T00:10:00",
    "2024-06-30T23:50:00Z",
    "2024-07-01T00:20:00.000Z",
    "2024-07-01T00:25:00Z",
    "2024-09-30T18:50:00-05:00",
    "2024-10-01T00:00:00Z",
    "2024-02-30T00:00:00Z",
    "2024",
    "now",
    "",
    None,
]
OFFSET_SECONDS = [
    -0.000001,
    0,
    0,
    0.5,
    120,
    599.999999,
    600,
    1200,
    3600,
    4800,
    8400.000001,
]
LINKS = [{"url": "https://example.com"}, {"url": None}, None, None]


def generate_tables(seed: int) -> dict[str, list]:
    """Generate all landed tables, with rows shuffled and some duplicated."""
    draw = Random(seed)

    def generate_feed(make_row, count: int) -> list:
        rows = [make_row(draw, landing_id) for landing_id in range(1, count + 1)]
        return draw.sample(rows + rows[::7], len(rows) + len(rows[::7]))

    return {
        "sheet_snapshots": _generate_snapshots(draw),
        "price_history": [
            _generate_price_entry(draw, entry_id)
            for entry_id in draw.sample(range(-9, 999), 70)
        ],
        "outage_records": generate_feed(_generate_record, 300),
        "record_id_pages": generate_feed(_generate_page, 30),
        "manual_claims": [
            (draw.choice([*PORTFOLIO_IDS, 99]), draw.choice([*CLAIM_IDS, None]))
            for _ in range(90)
        ],
        "record_fields": RECORD_FIELDS,
        "field_mapping": [
            (position, *entry) for position, entry in enumerate(FIELD_MAPPING)
        ][::-1],
        "write_acks": generate_feed(_generate_ack, 5000),
        "turbine_tags": [
            (line_id, draw.choice(["b.csv", "a 1%.csv", "7", "_x/y=z.csv", ""]), tag)
            for line_id, tag in enumerate(
                [*draw.choices(TAGS, k=30), *EDGE_CASE_STRINGS, "  ", "tag"]
            )
        ],
        "tag_lookups": generate_feed(_generate_tag_lookup, 25),
        "summary_responses": generate_feed(_generate_summary_response, 50),
        "sensor_samples": generate_feed(_generate_sample, 250)
        + _generate_idle_samples(draw),
    }


def _generate_snapshots(draw: Random) -> list[dict]:
    titles_by_sheet = {
        "Price Thresholds": [
            "Internal Name",
            "Plant Code",
            "Subplant",
            "Row ID",
            *DATE_TITLES,
        ],
        "Claim Tracker": TRACKER_TITLES,
        "Claim Archive": ["Record #*", "Site*"],
        "Task Template": ["Claim / Task Name", "Task Status", "Owner"],
        "claim tracker": ["Record #*"],
    }
    row_counts = {"Claim Tracker": [0, 25, 25, 25], "Task Template": [0, 14, 24, 24]}
    snapshots = []
    for snapshot_id in draw.sample(range(500), 75):
        sheet_name = draw.choice(["Price Thresholds", *titles_by_sheet])
        columns = dict(
            enumerate(
                titles_by_sheet[sheet_name], 9_007_199_254_740_993 + len(sheet_name)
            )
        )
        sheet_columns = [
            {
                "column_id": column_id,
                "title": columns[column_id],
                "column_type": draw.choice(["DATE", None]),
                "column_index": draw.choice([3, None]),
                "formula": draw.choice(["=1", "", None]),
            }
            for column_id in draw.sample(list(columns), len(columns))
            if draw.random() < 0.94
        ]
        rows = _rows(
            draw, columns, draw.choice(row_counts.get(sheet_name, [0, 6, 6, 6, 6]))
        )
        snapshots.append(
            {
                "snapshot_id": snapshot_id,
                "portfolio_id": draw.choice(PORTFOLIO_IDS),
                "sheet_id": 9_007_199_254_740_993
                + draw.choice([0, 0, 100])
                + len(sheet_name),
                "sheet_name": sheet_name,
                "fetched_at": draw.choice(FETCH_TIMES),
                "sheet_columns": (
                    sheet_columns if draw.random() < 0.96 else draw.choice([None, []])
                ),
                "sheet_rows": rows or draw.choice([None, []]),
            }
        )
    return snapshots


def _rows(draw: Random, columns: dict[int, str], count: int) -> list[dict]:
    def pick_cell_value(title: str) -> str | None:
        return draw.choice(CELL_VALUES.get(title, EDGE_CASE_STRINGS))

    row_ids = draw.sample(
        range(9_100_000_000_000_001, 9_100_000_000_000_004 + count), count
    )
    rows = []
    for position, row_id in enumerate(row_ids):
        cells = [
            {
                "column_id": column_id,
                "raw_value": pick_cell_value(title),
                "display_value": draw.choice([pick_cell_value(title), None, None]),
                "formula": draw.choice(["=A1", "", None, None]),
                "hyperlink": draw.choice(LINKS),
            }
            for column_id, title in columns.items()
            if draw.random() < 0.9
        ]
        rows.append(
            {
                "row_id": row_id,
                "row_no": draw.choice([1, 7, None]),
                "parent_id": draw.choice([None, None, 5, *row_ids[:position][-2:] * 6]),
                "indent": draw.choice([2, None]),
                "cells": cells if draw.random() < 0.93 else draw.choice([None, []]),
            }
        )
    return rows


def _generate_price_entry(draw: Random, entry_id: int) -> tuple:
    start_times = [datetime(2025, month, 1) for month in (1, 2, 3)]
    start_times += [
        datetime(2024, 7, 1),
        datetime(2024, 7, 1, 0, 5, 0, 500),
        datetime(1969, 1, 2),
    ]
    return (
        entry_id,
        draw.choice([1, 1, 2, 3, 4, 77]),
        draw.choice(["E1", "E1", None]),
        draw.choice(["Mesa"] * 40 + EDGE_CASE_STRINGS),
        draw.choice(PLANT_CODES),
        draw.choice(["M", "M", "M", None]),
        draw.choice([1, 1, 1, 2, 0, None]),
        draw.choice(start_times * 3 + [None]),
        draw.choice(
            [10.0, 10.0, 10.0, 10.001, 20.0, -0.125, 0.1 + 0.2, 1e7, nan, None]
        ),
    )


def _maybe_corrupt_json(draw: Random, document: object) -> str | None:
    """Serialize to JSON, occasionally truncating, extending, wrapping or replacing the output."""
    text = json.dumps(document, ensure_ascii=draw.random() < 0.5)
    if draw.random() < 0.88:
        return text
    truncated = text[: draw.randrange(len(text))]
    replacements = [None, "", "null", "<html>", "{'3':1}"]
    return draw.choice([truncated, text + "}", text + text, f"[{text}]", *replacements])


def _some(draw: Random, fields: dict, share: float = 0.95) -> dict:
    return {name: value for name, value in fields.items() if draw.random() < share}


def _generate_record(draw: Random, fetch_id: int) -> tuple:
    def maybe_wrap(value: object) -> object:
        return draw.choice([{"value": value}] * 20 + [value] * 8 + [{"other": value}])

    record = _some(
        draw,
        {key: maybe_wrap(draw.choice(pool)) for key, pool in RECORD_VALUES.items()},
    )
    return (
        fetch_id,
        draw.choice(PORTFOLIO_IDS),
        draw.choice(FETCH_TIMES),
        _maybe_corrupt_json(draw, record),
    )


def _generate_page(draw: Random, page_id: int) -> tuple:
    ids = draw.choices(RECORD_VALUES["3"] + ["unfetched"], k=6)
    envelopes = {
        "record": draw.choice(
            [[{"f": {"#text": i}} for i in ids[:3]] + [{}, None], [], None]
        ),
        "data": [{"3": {"value": i}} for i in ids[3:]] + [{"3": None}, None],
    }
    return (
        page_id,
        draw.choice(PORTFOLIO_IDS),
        FETCHED_AT,
        _maybe_corrupt_json(draw, _some(draw, envelopes, 0.6)),
    )


def _generate_ack(draw: Random, ack_id: int) -> tuple:
    return (
        ack_id,
        draw.choice(PORTFOLIO_IDS),
        draw.choice(FETCH_TIMES),
        draw.choice(CLAIM_IDS),
        draw.choice(["update", "add", "add", "phase", "task", "other"]),
        draw.choice([1, 1, 2, 3, 4, None]),
        draw.choice([0, 0, 1, ack_id]),
        draw.choice([1, 2, 3]),
        draw.choice(["success", "success", "success", "failed", "Success", None]),
        None,
        draw.choice([ack_id] * 6 + [None]),
        draw.choice(["too long", "locked", None]),
        FETCHED_AT + timedelta(seconds=draw.randrange(3)),
    )


def _generate_tag_lookup(draw: Random, lookup_id: int) -> tuple:
    second_match = {"WebId": "second"}
    matches = [[{"WebId": f"W{lookup_id}"}, second_match], [{}, second_match], [], None]
    body = {
        tag: _some(draw, {"Status": 404, "Content": {"Items": draw.choice(matches)}})
        for tag in draw.sample(TAGS, 4)
    }
    status = draw.choice([200, 200, 207, 500, None])
    return lookup_id, draw.choice(FETCH_TIMES), status, _maybe_corrupt_json(draw, body)


def _generate_summary_response(draw: Random, response_id: int) -> tuple:
    def generate_item() -> dict | None:
        reading = draw.choice(
            [1.5, 2, 7.25, -9999, "3.5", "Bad Input", {"Value": 1}, True, None]
        )
        value = _some(
            draw, {"Timestamp": draw.choice(ISO_TIMESTAMPS), "Value": reading}
        )
        summary_type = draw.choice(
            ["Average", "Minimum", "Maximum"] * 3 + ["Count", "average", None]
        )
        return draw.choice(
            [_some(draw, {"Type": summary_type, "Value": value})] * 20 + [None]
        )

    def generate_tag_response() -> dict | None:
        items = draw.choice([[generate_item() for _ in range(12)]] * 6 + [[], None])
        fields = {
            "Status": draw.choice([200] * 8 + [404, None]),
            "Content": {"Items": items},
        }
        return draw.choice([_some(draw, fields)] * 20 + [None])

    start = JULY_START + timedelta(days=draw.choice([0, 0, 0, -1, 31, 91, 92]))
    body = {
        tag: generate_tag_response() for tag in draw.sample(TAGS, draw.randrange(5))
    }
    status = draw.choice([200, 200, 200, 207, 207, 502, None])
    return (
        response_id,
        start,
        start,
        draw.choice(FETCH_TIMES),
        status,
        _maybe_corrupt_json(draw, body),
    )


def _generate_sample(draw: Random, sample_id: int) -> tuple:
    tag = draw.choice([*TAGS, "before.1970"])
    base_time = datetime(1970, 1, 1, tzinfo=UTC) if tag == "before.1970" else JULY_START
    day_offsets = (
        [-35, -1, 0, 0, 0, 0, 0, 1, 2, 4, 62, 93] if tag in TAGS[:2] else [-1, 0, 0, 0]
    )
    ts = base_time + timedelta(
        days=draw.choice(day_offsets), seconds=draw.choice(OFFSET_SECONDS)
    )
    reading = draw.choice([draw.uniform(-50, 50)] * 8 + [0.1, 0.1, nan, inf, None])
    return (
        sample_id,
        tag,
        ts,
        reading,
        JULY_START + timedelta(days=draw.choice([0, 30, 60, 90, 120])),
    )


def _generate_idle_samples(draw: Random) -> list[tuple]:
    """Generate samples for a turbine that idles repeatedly in varying wind around outage times."""
    readings = {
        "GP1.T1.rotor_speed": [0, 0.5, 12, None],
        "GP1.T1.wind_speed": [2, 9, 9],
    }
    tag_times = (
        (tag, JULY_START + timedelta(minutes=draw.randrange(-90, 300)))
        for tag in [*readings] * 15
    )
    return [
        (n, tag, ts, draw.choice(readings[tag]), ts)
        for n, (tag, ts) in enumerate(tag_times, 9000)
    ]


def close_prices(seed: int) -> dict[str, list]:
    """Generate price sheets and a price history whose prices differ by about the tolerance.

    Whether such a price is appended depends on exactly which entry is the latest at that point.
    """
    draw = Random(seed)
    prices = ["10", "10", "10.0006", "9.9993", "10.0015", "10.0021"]
    titles = ["1/1/25", "2/1/25", "2-1-25", "3/1/25", "4/1/25", "4.1.25", "5/1/25"]

    def generate_snapshot(snapshot_id: int) -> dict:
        rows = [
            [
                draw.choice(PLANT_CODES),
                str(draw.randrange(3)),
                *draw.choices([*prices, None], k=4),
            ]
            for _ in range(12)
        ]
        columns = ["Plant Code", "Subplant", *draw.sample(titles, 4)]
        fetched_at = FETCHED_AT + timedelta(days=snapshot_id // 4 - draw.randrange(3))
        return make_sheet_snapshot(
            snapshot_id,
            "Price Thresholds",
            columns,
            rows,
            draw.randrange(4),
            fetched_at,
        )

    unit_keys = product(range(4), ["GP1", "GP2", "gp1", ""], range(3))
    baseline_entries = [
        (
            -index,
            portfolio_id,
            "E1",
            "Mesa",
            plant,
            "M",
            subplant,
            datetime(2024, 12, 1),
            10.0,
        )
        for index, (portfolio_id, plant, subplant) in enumerate(unit_keys, 1)
        if draw.random() < 0.8
    ]
    return {
        "sheet_snapshots": [
            generate_snapshot(snapshot_id) for snapshot_id in draw.sample(range(36), 36)
        ],
        "price_history": baseline_entries
        + [_generate_price_entry(draw, entry_id) for entry_id in range(80)],
    }
