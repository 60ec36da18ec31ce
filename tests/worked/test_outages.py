from datetime import UTC, datetime

from tests.builders import (
    EARLIER,
    FETCHED_AT,
    RECORD_FIELDS,
    LATER,
    make_eligible_record,
)

NOVEMBER_MILLIS = 1730419200000
HOUR_MILLIS = 3_600_000


def make_records(changes_by_claim):
    indexed_changes = enumerate(changes_by_claim.items())
    return [
        make_eligible_record(n, claim_id, changes=changes)
        for n, (claim_id, changes) in indexed_changes
    ]


def test_eligibility_thresholds_are_exclusive_and_start_date_is_inclusive(run_job):
    records = make_records(
        {
            "wind on": {27: 216000},
            "wind above": {27: "216000.01"},
            "solar on": {16: "Solar", 27: 160000},
            "solar above": {16: "Solar", 27: 160001},
            "bess above": {16: "BESS", 27: 160001},
            "hydro": {16: "Hydro", 27: 9e9},
            "padded": {16: "Wind "},
            "hours on": {27: None, 28: 720 * HOUR_MILLIS},
            "hours above": {16: None, 28: 720 * HOUR_MILLIS + 1},
            "first day": {42: NOVEMBER_MILLIS},
            "day before": {42: NOVEMBER_MILLIS - 1},
            "capital": {41: "Yes"},
        }
    )
    records.append(make_eligible_record(99, "capital", fetched_at=EARLIER))
    columns = ["claim_id", "by_downtime", "by_cost"]
    assert run_job("eligible_claims", *columns, outage_records=records) == [
        ("bess above", False, True),
        ("first day", False, True),
        ("hours above", True, False),
        ("solar above", False, True),
        ("wind above", False, True),
    ]


def test_current_record_uses_latest_fetch_with_lowest_id_as_tiebreaker(run_job):
    current_json = """{"3": 12, "7": {"other": 1}, "18": {"value": {}}, "21": "-0.5", "27": "1,250",
        "28": {"value": " 9e6 "}, "30": {"value": {"#text": "Gearbox"}}, "42": 1e18}"""
    records = [
        make_eligible_record(1, "12", fetched_at=EARLIER),
        make_eligible_record(3, "12"),
    ]
    records += [(2, 1, FETCHED_AT, current_json)] * 2
    columns = [
        "claim_id",
        "fetch_id",
        "plant_name",
        "unit_number",
        "root_cause",
        "started_at",
    ]
    columns += ["reported_at", "repair_cost", "downtime_hours"]
    started_at = datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC)
    actual = run_job("outage_table", *columns, outage_records=records)
    assert actual == [("12", 2, None, "", "Gearbox", started_at, None, None, 2.5)]


def test_rejects_are_deduplicated_and_include_reason(run_job):
    # Synthetic payloads, deliberately malformed for this test.
    payloads = [
        None,
        '{"3": "7", "7": ',
        '{"3": ""}',
        "{}",
        '{"3": "8", "27": "unfit"}',
    ]
    records = [(n, 1, FETCHED_AT, payload) for n, payload in enumerate(payloads)] * 2
    manual_claims = [(1, "7"), (1, "7"), (1, "8"), (1, "8 "), (1, ""), (1, None)]
    columns = ["fetch_id", "claim_id", "reason"]
    assert run_job(
        "claim_rejects", *columns, outage_records=records, manual_claims=manual_claims
    ) == [
        (None, "7", "not_found"),
        (None, "8 ", "not_found"),
        (0, None, "bad_json"),
        (1, None, "bad_json"),
        (2, None, "no_id"),
        (3, None, "no_id"),
    ]


def test_reconciles_listed_ids_with_fetched_records(run_job):
    pages = [
        (
            5,
            1,
            FETCHED_AT,
            '{"record": [{"f": {"#text": 1}}, {"f": {"#text": ""}}, {}]}',
        )
    ] * 2
    pages += [
        (6, 1, FETCHED_AT, '{"data": [{"3": {"value": "1"}}, {"3": {"value": "2"}}]}')
    ]
    pages += [(7, 1, FETCHED_AT, '{"record": null, "data": [{"3": {"value": "9"}}]}')]
    records = make_records({"1": {}, "3": {}})
    assert run_job("record_id_scan", record_id_pages=pages, outage_records=records) == [
        (1, "1", 2, 5, "ok"),
        (1, "2", 1, 6, "not_fetched"),
        (1, "3", 0, None, "not_listed"),
    ]


def test_field_quality_counts_missing_empty_invalid_and_valid_values(run_job):
    records = make_records(
        {
            "1": {},
            "2": {7: "", 27: "$5", 42: 1e18},
            "3": {7: 5, 27: "1e3", 42: None},
            "4": {27: ""},
        }
    )
    fields = [field for field in RECORD_FIELDS if field[0] in ("7", "27", "42")]
    assert run_job(
        "outage_field_quality", outage_records=records, record_fields=fields
    ) == [
        (1, "27", "Estimated Cost", 4, 0, 1, 1, 2),
        (1, "42", "Reported Date", 4, 1, 0, 1, 2),
        (1, "7", "Plant Name", 4, 0, 1, 0, 3),
    ]


def test_revisions_are_ordered_by_fetch_time_and_flag_eligibility_changes(run_job):
    versions = [
        (1, LATER, 400_000),
        (2, FETCHED_AT, 5),
        (3, FETCHED_AT, 900_000),
        (4, EARLIER, 300_000),
    ]
    records = [
        make_eligible_record(n, "7", changes={27: cost}, fetched_at=fetched_at)
        for n, fetched_at, cost in versions
    ]
    columns = ["version_no", "fetch_id", "superseded_at", "previous_cost", "transition"]
    assert run_job("outage_revisions", *columns, outage_records=records) == [
        (1, 4, FETCHED_AT, None, "entered"),
        (2, 2, LATER, 300_000, "left"),
        (3, 1, None, 5, "entered"),
    ]
