from datetime import UTC, date, datetime
from math import nan

from tests.builders import make_eligible_record, make_sheet_snapshot

JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)
HISTORY = [
    (entry_id, 1, None, name, code, None, 1, start, price)
    for entry_id, name, code, start, price in [
        (1, "Mesa", "A", FEBRUARY, 20.0),
        (2, "Mesa", "A", FEBRUARY, 10.0),
        (3, "Ridge", "A", JANUARY, -0.125),
        (4, None, "B", None, nan),
        (5, None, "B", JANUARY, 5.125),
        (6, None, None, JANUARY, 5.0),
    ]
]
TITLES = ["Plant Code", "Subplant", "1/1/25", "2/1/25", "3/1/25", "4/1/25"]
ROWS = [
    ["A", "1", "3", "10", "10.001", "10.002"],
    ["B", "1", None, "5"],
    [None, "1", "5", "5"],
]
TABLES = {
    "price_history": HISTORY,
    "sheet_snapshots": [make_sheet_snapshot(1, "Price Thresholds", TITLES, ROWS)],
}


def test_price_valid_from_is_inclusive(run_job):
    def make_outage(claim_id, plant_code, start, offset_millis):
        changes = {
            8: plant_code,
            21: int(start.replace(tzinfo=UTC).timestamp()) * 1000 + offset_millis,
        }
        return make_eligible_record(claim_id, str(claim_id), changes=changes)

    records = [
        make_outage(1, "A", JANUARY, -1),
        make_outage(2, "A", FEBRUARY, -1),
        make_outage(3, "A", FEBRUARY, 0),
        make_outage(4, None, FEBRUARY, 0),
    ]
    columns = ["claim_id", "valid_from", "threshold_price"]
    assert run_job(
        "outage_prices", *columns, outage_records=records, price_history=HISTORY
    ) == [
        ("1", None, None),
        ("2", JANUARY, -0.125),
        ("3", FEBRUARY, 10),
        ("4", None, None),
    ]
