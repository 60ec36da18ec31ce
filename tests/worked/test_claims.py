from datetime import date

from tests.builders import (
    EARLIER,
    FETCHED_AT,
    RECORD_FIELDS,
    LATER,
    make_ack,
    make_eligible_record,
    make_sheet_snapshot,
)

NAME, KEY = "Claim / Task Name", "Record #*"
TRACKER_ROWS = [
    ["1", "Mesa", "2.0000009", ""],
    ["1", "old"],
    ["2"],
    ["5", "mesa", "2.000002"],
    ["6"],
    ["6.0"],
    [""],
]
# Claims 1 and 5 are updated, 3 and 4 are added, 2 is archived, 6 is closed and 7 has no record.
TABLES = {
    "sheet_snapshots": [
        make_sheet_snapshot(
            1, "Claim Tracker", [KEY, "Site*", "Hours", "Copy", NAME], TRACKER_ROWS
        ),
        make_sheet_snapshot(2, "Claim Archive", [KEY], ["2"]),
        make_sheet_snapshot(
            3, "Task Template", [NAME], [["first"], [None], *["x"] * 21]
        ),
    ],
    "outage_records": [
        make_eligible_record(1, "1", changes={28: 7_200_000}),
        make_eligible_record(2, "2"),
        make_eligible_record(3, "3"),
        make_eligible_record(4, "4", changes={16: None, 27: None, 42: None}),
        make_eligible_record(
            5, "5", changes={27: -50, 28: 7_200_000, 42: 1740787200000}
        ),
        make_eligible_record(6, "6", changes={41: "no"}),
        make_eligible_record(7, "6", fetched_at=EARLIER),
        make_eligible_record(8, "1", portfolio_id=2),
    ],
    "manual_claims": [(1, claim_id) for claim_id in "1457"],
    "record_fields": RECORD_FIELDS,
    "field_mapping": [
        (1, "Plant Name", "Site*"),
        (2, "Total Downtime", "Hours"),
        (3, "Technology", "Copy"),
        (4, "Plant Name", "Copy"),
    ],
    "write_acks": [
        make_ack(1, "1", "update"),
        make_ack(2, "3", "add", "failed"),
        make_ack(3, "3", "add"),
        make_ack(4, "4", "add", None, processed_at=LATER),
        make_ack(5, "4", "add"),
        make_ack(6, "5", "update", run_at=EARLIER),
    ],
}

ACKS = [
    make_ack(1, "a", "add", "failed", error_msg="first try"),
    *[make_ack(2, "a", "add", attempt=2)] * 2,
    make_ack(3, "b", "add", None, error_msg="timeout", processed_at=LATER),
    make_ack(4, "b", "add"),
    make_ack(5, "c", "add", batch_no=1),
    make_ack(6, "a", "phase", template_idx=1),
    make_ack(7, "a", "task", "failed", 2, error_msg="bad row"),
    make_ack(8, "a", "task", "failed", 4, error_msg="held back"),
    make_ack(9, "a", "task", "success", 4, batch_no=1),
]


def test_dry_run_lists_only_changed_cells(run_job):
    columns = ["claim_id", "title", "old_value", "change_kind"]
    assert run_job("claim_cell_changes", *columns, **TABLES) == [
        ("1", "Copy", "", "fill"),
        ("5", "Copy", None, "fill"),
        ("5", "Hours", "2.000002", "overwrite"),
        ("5", "Site*", "mesa", "overwrite"),
    ]


def test_legacy_sync_uses_last_duplicate_row_and_later_third_phase(run_job):
    rows = run_job("claim_sync_legacy", **TABLES)
    assert len(rows) == 4 + 2 * 22
    assert [
        row[1:] for row in rows if row[1] in "13" and row[2] in (0, 13, 14, 15)
    ] == [
        ("1", 0, "update", "manual", 102, None),
        ("3", 0, "add", "query", None, None),
        ("3", 13, "task", "query", None, 3),
        ("3", 14, "phase", "query", None, 0),
        ("3", 15, "task", "query", None, 14),
    ]


def test_legacy_cells_use_all_field_mappings_and_copy_blanks(run_job):
    columns = ["claim_id", "template_idx", "title", "text_value", "number_value"]
    cells = run_job("claim_cells_legacy", *columns, **TABLES)
    assert [cell for cell in cells if cell[:2] in [("1", 0), ("3", 1), ("3", 2)]] == [
        ("1", 0, "Copy", "Mesa", None),
        ("1", 0, "Hours", None, 2.0),
        ("1", 0, "Site*", "Mesa", None),
        ("3", 1, NAME, "first", None),
        ("3", 2, NAME, "", None),
    ]


def test_stale_row_reports_first_matching_reason(run_job):
    assert run_job("stale_tracked_claims", **TABLES) == [
        (1, 102, "1", "duplicate"),
        (1, 103, "2", "archived"),
        (1, 105, "6", "not_open"),
        (1, 106, "6.0", "no_record"),
    ]


def test_exposure_distinguishes_null_groups_from_rollup_totals(run_job):
    assert run_job("claim_exposure", **TABLES) == [
        ("fleet", None, None, 4, 2, 1, 599_950, 4, 1),
        ("month", None, None, 1, 1, 1, 0, 0, 1),
        ("month", "Wind", date(2025, 2, 1), 2, 1, 1, 600_000, 2, 0),
        ("month", "Wind", date(2025, 3, 1), 1, 0, 1, -50, 2, 0),
        ("technology", None, None, 1, 1, 1, 0, 0, 1),
        ("technology", "Wind", None, 3, 1, 1, 599_950, 4, 0),
    ]


def test_funnel_counts_each_open_claim_once(run_job):
    assert run_job("claim_funnel", **TABLES) == [
        (1, "manual", "failed", 2, 2 / 6),
        (1, "manual", "not_found", 1, 1 / 6),
        (1, "query", "added", 1, 1 / 6),
        (1, "query", "archived", 1, 1 / 6),
        (1, "query", "updated", 1, 1 / 6),
        (2, "query", "not_ready", 1, 1),
    ]


def test_subtasks_are_created_only_for_successful_adds(run_job):
    rows = run_job("subtask_rows", **TABLES)
    assert rows[:2] == [
        (1, "3", 1, 5003, 1, None, "first", 1),
        (1, "3", 2, 5003, 2, 1, None, 0),
    ]
    assert rows[21:] == [(1, "3", 22, 5003, 2, 13, "x", 1)]


def test_claim_stream_keeps_latest_accepted_record(run_job):
    assert run_job(
        "stream_claim_sync", "claim_id", "fetch_id", "sheet_row_id", **TABLES
    ) == [
        ("1", 1, 101),
        ("3", 3, None),
        ("4", 4, None),
        ("5", 5, 104),
        ("6", 7, 105),
    ]


def test_subtask_counts_use_latest_acks(run_job):
    assert run_job("subtask_counts", write_acks=ACKS) == [
        (1, FETCHED_AT, "a", 5002, 2, 1, "success"),
        (1, FETCHED_AT, "c", 5005, 0, 0, "failed"),
    ]


def test_batch_ledger_uses_latest_acks_within_each_batch(run_job):
    assert [row[2:] for row in run_job("batch_ledger", write_acks=ACKS)] == [
        ("add", 0, 2, 1, 1, False, 2, LATER, "timeout"),
        ("add", 1, 1, 1, 0, True, 1, FETCHED_AT, None),
        ("phase", 0, 1, 1, 0, True, 1, FETCHED_AT, None),
        ("task", 0, 2, 0, 2, False, 1, FETCHED_AT, "held back"),
        ("task", 1, 1, 1, 0, True, 1, FETCHED_AT, None),
    ]


def test_success_rates_round_half_to_even(run_job):
    outcomes = enumerate(["success", *["failed"] * 31], 100)
    acks = [
        make_ack(n, str(n), "update", outcome, run_at=LATER) for n, outcome in outcomes
    ]
    acks += [*ACKS, make_ack(50, "a", "task", template_idx=2, run_at=EARLIER)]
    assert run_job("run_success_rates", write_acks=acks) == [
        (1, EARLIER, 0, 0, 0, 0, 1, 0),
        (1, FETCHED_AT, 0, 0, 3, 2, 2, 66.67),
        (1, LATER, 32, 1, 0, 0, 0, 3.12),
    ]


def test_write_stream_deduplicates_retried_writes(run_job):
    assert run_job("stream_write_ledger", write_acks=ACKS) == [
        (1, FETCHED_AT, "add", 3, 2, 1, 2, LATER),
        (1, FETCHED_AT, "phase", 1, 1, 0, 0, FETCHED_AT),
        (1, FETCHED_AT, "task", 2, 1, 1, 1, FETCHED_AT),
    ]


def test_run_summary_reports_all_totals(run_job):
    # Claims 1 to 5 are tracked, 6 to 12 are new, 13 is archived, and 14 has no record.
    snapshots = [
        make_sheet_snapshot(1, "Claim Tracker", [KEY], "12345"),
        make_sheet_snapshot(
            2,
            "Claim Archive",
            [KEY],
            [[str(n)] for n in (13, 13, *range(20, 28))] + [[""]],
        ),
        TABLES["sheet_snapshots"][2],
    ]
    acks = [
        *(make_ack(n, str(n), "update", batch_no=n // 3) for n in (1, 2, 3, 4)),
        make_ack(5, "5", "update", "failed", batch_no=1),
        *(make_ack(n, str(n), "add", batch_no=n % 3) for n in (6, 7, 8, 9, 10)),
        make_ack(11, "11", "add", "failed"),
        *(make_ack(20 + n, "6", "task", template_idx=n) for n in (4, 5, 6, 7)),
        make_ack(30, "6", "phase", template_idx=3),
        make_ack(31, "7", "phase", template_idx=1),
        make_ack(32, "8", "phase", "failed", template_idx=1),
        make_ack(33, "11", "phase", template_idx=1),
        make_ack(34, "9", "phase", template_idx=1, run_at=EARLIER),
    ]
    summary = run_job(
        "claim_run_summary",
        sheet_snapshots=snapshots,
        outage_records=[make_eligible_record(n, str(n)) for n in range(1, 14)],
        manual_claims=[(1, "14")],
        write_acks=acks,
    )
    assert summary == [(1, FETCHED_AT, 13, 9, 5, 7, 4, 1, 5, 2, 2, 3, 6, 2)]
