import json
from dataclasses import replace
from datetime import timedelta

import pytest

from tests.builders import (
    FETCHED_AT,
    RECORD_FIELDS,
    LATER,
    Stopped,
    make_ack,
    make_eligible_record,
    figures,
    write_landed_tables,
    next_day_settings,
    make_sheet_snapshot,
    stop_at,
    get_output_table,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    rows_of,
    run_sql_file,
    collect_sorted_tuples,
)
from wattledger import plain_sql
from wattledger.errors import InputError
from wattledger.plans import claims, ledgers, outages
from wattledger.run import Run
from wattledger.sinks.outbox import Outbox
from wattledger.sinks.trackers import TrackerTable

FIELD_MAPPING = [
    (1, "Record ID#", "Record #*"),
    (2, "Plant Name", "Site*"),
    (3, "Plant Name", "Copy"),
]
TRACKER_TITLES = ["Record #*", "Site*", "Owner", "Claim / Task Name", "Copy"]


def make_portfolio_tables(**overrides) -> dict:
    """Build input tables where claim 1 has two tracker rows, claim 2 is tracked but archived, and claim 3 is new."""
    tracker_rows = [["1", "old", "Kim"], ["1", "old"], ["2", "old"]]
    tables = {
        "sheet_snapshots": [
            make_sheet_snapshot(1, "Claim Tracker", TRACKER_TITLES, tracker_rows),
            make_sheet_snapshot(2, "Claim Archive", ["Record #*"], [["2"]]),
            make_sheet_snapshot(
                3,
                "Task Template",
                ["Claim / Task Name"],
                [[f"step {n}"] for n in range(1, 24)],
            ),
        ],
        "outage_records": [make_eligible_record(n, str(n)) for n in (1, 2, 3)],
        "manual_claims": [(1, "1"), (1, "unknown")],
        "record_fields": RECORD_FIELDS,
        "field_mapping": FIELD_MAPPING,
        "write_acks": [],
    }
    return tables | overrides


def test_claim_plan_updates_first_match_skips_archived_and_adds_new(
    spark, tmp_path, settings
):
    records = [
        *make_portfolio_tables()["outage_records"],
        make_eligible_record(9, "1", portfolio_id=2),
    ]
    plan = claims.claim_plan(
        spark,
        write_landed_tables(tmp_path, **make_portfolio_tables(outage_records=records)),
        settings,
    )

    assert collect_sorted_tuples(plan) == [
        (1, "1", "query", "update", 101),
        (1, "3", "query", "add", None),
    ]
    assert collect_sorted_tuples(
        get_output_table(spark, settings, "portfolios_not_ready").read()
    ) == [(2, "no_sheets")]
    assert figures(settings, "claims_archived")["row_count"] == 1


def test_claim_details_normalizes_fields(spark, tmp_path, settings):
    valid_values = {
        3: 1,
        18: "T7",
        21: "1640995200000",
        27: "125000.50",
        28: "7200000",
        34: "40.7128",
    }
    valid_values |= {30: {"#text": "Gearbox", "BR": [None]}, 35: -74.006}
    invalid_values = {
        3: 2,
        18: "",
        21: "soon",
        27: "invalid",
        28: "long",
        30: {},
        34: "invalid",
        35: "",
    }
    records = [
        (
            n,
            1,
            FETCHED_AT,
            json.dumps({key: {"value": value} for key, value in values.items()}),
        )
        for n, values in enumerate([valid_values, invalid_values, {3: 3}])
    ]
    expected = {
        "Unit Number": ["T7", "", "Multiple Units"],
        "Actual Start Date": ["2022-01-01T00:00:00Z", "soon", "2000-01-01T00:00:00Z"],
        "Estimated Cost": ["$125,000.50", "$0.00", "NO_DATA"],
        "Total Downtime": [2.0, 0.0, "NO_DATA"],
        "Root Cause": ["Gearbox", "", "NO_DATA"],
        "Latitude": [40.7128, 0.0, "NO_DATA"],
        "Longitude": [-74.006, 0.0, "NO_DATA"],
    }
    tables = make_portfolio_tables(
        outage_records=records,
        manual_claims=[(1, claim_id) for claim_id in "1234"],
        field_mapping=[(n, label, label) for n, label in enumerate(expected)],
    )
    details = outages.claim_details(
        spark, write_landed_tables(tmp_path, **tables), settings
    )

    actual = {}
    for row in details.orderBy("claim_id").collect():
        field_value = row.number_value if row.text_value is None else row.text_value
        actual.setdefault(row.source_field, []).append(field_value)
    assert actual == expected
    metrics = figures(settings, "claim_extract")
    assert [metrics[name] for name in ("successful_claims", "failed_claims")] == [3, 1]
    timestamps = (
        get_output_table(spark, settings, "claim_details")
        .read()
        .select("extracted_at")
        .distinct()
    )
    assert collect_sorted_tuples(timestamps) == [(settings.run_at,)]


@pytest.mark.parametrize(
    "job", [outages.record_field_schema, outages.claim_details, claims.claim_sync]
)
@pytest.mark.parametrize("mapping", [{}, {"field_mapping": []}])
def test_missing_field_mapping_raises_before_writing(
    spark, tmp_path, settings, job, mapping
):
    tables = {
        name: rows
        for name, rows in make_portfolio_tables().items()
        if name != "field_mapping"
    }
    with pytest.raises(InputError, match="missing"):
        job(spark, write_landed_tables(tmp_path / "in", **tables, **mapping), settings)
    assert not (tmp_path / "out").exists()


def test_field_mapping_loads_from_file(spark, tmp_path, settings):
    path = tmp_path / "mapping.json"
    path.write_text(
        json.dumps([{"source_field": "Technology", "target_title": "Owner"}])
    )
    file_settings = replace(settings, field_mapping_file=str(path))
    cells = claims.claim_payloads(
        spark, write_landed_tables(tmp_path, **make_portfolio_tables()), file_settings
    )
    assert collect_sorted_tuples(
        cells.filter("claim_id = '1'"), "title", "text_value"
    ) == [("Owner", "Wind")]


def test_legacy_rules_fill_all_mapped_columns_of_last_match(spark, tmp_path, settings):
    legacy_settings = replace(settings, claims=settings.claims.legacy())
    cells = claims.claim_payloads(
        spark, write_landed_tables(tmp_path, **make_portfolio_tables()), legacy_settings
    )
    assert collect_sorted_tuples(
        cells.filter("claim_id = '1'"), "sheet_row_id", "title", "text_value"
    ) == [
        (102, "Copy", "Mesa"),
        (102, "Record #*", "1"),
        (102, "Site*", "Mesa"),
    ]


def test_claim_sync_handles_restart_incremental_run_and_new_snapshot(
    spark, tmp_path, settings
):
    def read_row_keys():
        tracker = get_output_table(
            spark, settings, "claim_tracker", TrackerTable
        ).read()
        return [
            row.row_key
            for row in tracker.orderBy("portfolio_id", "row_order").collect()
        ]

    def collect_sites(cells):
        return collect_sorted_tuples(
            cells.filter("column_id = 2"), "row_key", "text_value"
        )

    not_ready_snapshot = make_sheet_snapshot(
        4, "Claim Tracker", ["Site*"], [["kept"]], portfolio_id=2
    )
    snapshots = [*make_portfolio_tables()["sheet_snapshots"], not_ready_snapshot]
    data_dir = write_landed_tables(
        tmp_path / "first", **make_portfolio_tables(sheet_snapshots=snapshots)
    )
    with stop_at("claim_tracker", after=True), pytest.raises(Stopped):
        claims.claim_sync(spark, data_dir, settings)
    cells = claims.claim_sync(spark, data_dir, settings)

    claim_3_keys = [f"new/{n}/3" for n in range(23)]
    assert read_row_keys() == ["101", "102", "103", *claim_3_keys, "101"]
    assert collect_sites(cells) == [
        ("101", "Mesa"),
        ("102", "old"),
        ("103", "old"),
        ("new/0/3", "Mesa"),
    ]
    assert collect_sorted_tuples(
        cells.filter("column_id = 3"), "row_key", "text_value"
    ) == [("101", "Kim")]
    summary = get_output_table(spark, settings, "claim_sync_summary").read()
    assert collect_sorted_tuples(summary, "updates", "adds", "subtasks_added") == [
        (1, 1, 22)
    ]

    # The sheets were not fetched again, but claim 3 has changed and claim 0 is new.
    records = [make_eligible_record(1, "3", site="Ridge"), make_eligible_record(2, "0")]
    data_dir = write_landed_tables(
        tmp_path / "second", **make_portfolio_tables(outage_records=records)
    )
    cells = claims.claim_sync(spark, data_dir, next_day_settings(settings))
    assert read_row_keys() == [
        "101",
        "102",
        "103",
        *claim_3_keys,
        *(f"new/{n}/0" for n in range(23)),
        "101",
    ]
    assert {("101", "Mesa"), ("new/0/3", "Ridge")} < {*collect_sites(cells)}

    # The next snapshot contains both claims, with row IDs assigned by the sheet service.
    new_snapshot = make_sheet_snapshot(
        5, "Claim Tracker", TRACKER_TITLES, [["3"], ["0"]], 1, FETCHED_AT + timedelta(1)
    )
    tables = make_portfolio_tables(
        outage_records=records, sheet_snapshots=[*snapshots, new_snapshot]
    )
    claims.claim_sync(
        spark,
        write_landed_tables(tmp_path / "third", **tables),
        next_day_settings(next_day_settings(settings)),
    )
    assert read_row_keys() == ["101", "102", "101"]


def test_single_portfolio_change_rewrites_one_bucket(spark, tmp_path, settings):
    table = get_output_table(spark, settings, "claim_tracker", TrackerTable)
    snapshots = [
        snapshot | {"portfolio_id": n, "snapshot_id": 10 * n + snapshot["snapshot_id"]}
        for n in (1, 2, 3)
        for snapshot in make_portfolio_tables()["sheet_snapshots"]
    ]

    def sync_and_count_buckets(day_offset, *records):
        tables = make_portfolio_tables(
            sheet_snapshots=snapshots, outage_records=records
        )
        run_settings = replace(settings, run_at=settings.run_at + timedelta(day_offset))
        claims.claim_sync(
            spark,
            write_landed_tables(tmp_path / str(day_offset), **tables),
            run_settings,
        )
        return len(table.folder.find(f"{table.versions()[-1]}/bucket=*"))

    assert (
        sync_and_count_buckets(
            1, make_eligible_record(1, "3"), make_eligible_record(2, "1", 2)
        )
        == 3
    )
    updated_records = make_eligible_record(1, "3"), make_eligible_record(
        2, "1", 2, site="Ridge"
    )
    assert sync_and_count_buckets(2, *updated_records) == 1
    snapshots.append(
        make_sheet_snapshot(99, "Claim Tracker", TRACKER_TITLES, [], 3, LATER)
    )
    assert [
        sync_and_count_buckets(3, *updated_records),
        sync_and_count_buckets(4, *updated_records),
    ] == [1, 0]
    assert collect_sorted_tuples(table.read().groupBy("portfolio_id").count()) == [
        (1, 3 + 23),
        (2, 3),
    ]
    ridge_df = table.read().filter("array_contains(cells.text_value, 'Ridge')")
    assert collect_sorted_tuples(ridge_df, "portfolio_id", "row_key") == [(2, "101")]


def test_stored_tracker_is_preserved_when_portfolio_is_no_longer_ready(
    spark, tmp_path, settings
):
    def read_tracker(portfolio_id):
        tracker_df = get_output_table(
            spark, settings, "claim_tracker", TrackerTable
        ).read()
        return rows_of(
            tracker_df.filter(f"portfolio_id = {portfolio_id}").orderBy("row_order")
        )

    snapshots = make_portfolio_tables()["sheet_snapshots"]
    other_snapshots = [
        snapshot | {"portfolio_id": 2, "snapshot_id": 10 + snapshot["snapshot_id"]}
        for snapshot in snapshots
    ]
    first_dir = write_landed_tables(
        tmp_path / "first",
        **make_portfolio_tables(sheet_snapshots=snapshots + other_snapshots),
    )
    claims.claim_sync(spark, first_dir, settings)
    rows_before = read_tracker(1)

    missing_key_snapshot = make_sheet_snapshot(
        20, "Claim Tracker", ["Site*"], fetched_at=LATER
    )
    tables = make_portfolio_tables(
        sheet_snapshots=[*snapshots, *other_snapshots, missing_key_snapshot],
        outage_records=[
            make_eligible_record(1, "1", site="Ridge"),
            make_eligible_record(2, "9", 2),
        ],
    )
    claims.claim_sync(
        spark,
        write_landed_tables(tmp_path / "second", **tables),
        next_day_settings(settings),
    )
    assert len(rows_before) == 26 and read_tracker(1) == rows_before
    assert len(read_tracker(2)) == 26


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_request_json_matches_payload_cells(spark, data, request):
    data_dir = request.getfixturevalue(data)
    batches = claims.outbox_batches(spark, data_dir)
    assert_matches_sql(
        batches.drop("request_json"),
        plain_sql.build_statement("claim_batches"),
        data_dir,
    )

    actual = {
        (batch["portfolio_id"], claim_id, cell.pop("columnId")): (
            row.get("id", "absent"),
            cell,
        )
        for batch in rows_of(batches)
        for claim_id, row in zip(
            batch["claim_ids"], json.loads(batch["request_json"]), strict=True
        )
        for cell in row["cells"]
    }
    expected = {}
    for cell in run_sql_file("claim_payloads", data_dir):
        value = (
            cell["number_value"] if cell["text_value"] is None else cell["text_value"]
        )
        content = {"formula": cell["formula"]} if cell["formula"] else {"value": value}
        key = cell["portfolio_id"], cell["claim_id"], cell["column_id"]
        expected[key] = cell["sheet_row_id"] or "absent", content
    assert actual == expected


def test_batch_failure_does_not_affect_other_batches(spark, tmp_path, settings):
    tables = make_portfolio_tables(
        outage_records=[make_eligible_record(n, str(n)) for n in range(10, 260)]
    )
    data_dir = write_landed_tables(tmp_path / "planned", **tables)
    batches = rows_of(
        claims.outbox_batches(spark, data_dir, settings).orderBy("batch_no")
    )
    assert [batch["row_count"] for batch in batches] == [100, 100, 50]
    assert batches[0]["claim_ids"][:3] == ["10", "100", "101"]

    acks = [
        make_ack(int(claim_id), claim_id, "add", outcome, batch_no=batch["batch_no"])
        for batch, outcome in zip(batches, ["success", "failed", "success"])
        for claim_id in batch["claim_ids"]
    ]
    acked_dir = write_landed_tables(
        tmp_path / "answered", **tables | {"write_acks": acks}
    )
    failed_df = ledgers.claim_settle(spark, acked_dir, settings).filter(
        "status = 'failed'"
    )
    assert_rows_equal(
        collect_sorted_tuples(failed_df, "claim_id"), zip(batches[1]["claim_ids"])
    )
    assert figures(settings, "add_ledger")["successful"] == 150
    assert "status" in get_output_table(spark, settings, "update_ledger").read().columns


def test_rerun_enqueues_only_changes_when_batch_membership_shifts(
    spark, tmp_path, settings
):
    def enqueue(run_settings, *records):
        snapshots = [
            *make_portfolio_tables()["sheet_snapshots"],
            make_sheet_snapshot(4, "Claim Archive", [], [], 1, LATER),
        ]
        tables = make_portfolio_tables(
            sheet_snapshots=snapshots, outage_records=records
        )
        batches = claims.outbox_batches(
            spark,
            write_landed_tables(tmp_path / f"{run_settings.run_at.day}", **tables),
            run_settings,
        )
        outbox_df = get_output_table(spark, settings, "claim_outbox", Outbox).read()
        columns = ["write_kind", "batch_no", "claim_ids"]
        return [collect_sorted_tuples(df, *columns) for df in (batches, outbox_df)]

    _, first_outbox = enqueue(
        settings, make_eligible_record(2, "2"), make_eligible_record(3, "3")
    )
    assert first_outbox == [("add", 0, ["3"]), ("update", 0, ["2"])]

    batches, second_outbox = enqueue(
        next_day_settings(settings),
        *(make_eligible_record(n, str(n)) for n in range(4)),
    )
    assert batches == [("add", 0, ["0", "3"]), ("update", 0, ["1", "2"])]
    assert second_outbox == sorted(
        [*first_outbox, ("add", 1, ["0"]), ("update", 1, ["1"])]
    )

    updated_records = [
        make_eligible_record(1, "1"),
        *(make_eligible_record(n, str(n), site="Ridge") for n in (2, 3)),
    ]
    _, third_outbox = enqueue(
        next_day_settings(next_day_settings(settings)), *updated_records
    )
    assert third_outbox == [*second_outbox, ("update", 2, ["2"])]


def test_tasks_are_enqueued_once_after_parent_phase_succeeds(spark, tmp_path, settings):
    def read_outbox(level):
        outbox = get_output_table(spark, settings, f"{level}_outbox", Outbox)
        requests = outbox.read("parent_row_id bigint, template_idxs array<int>")
        return collect_sorted_tuples(requests, "parent_row_id", "template_idxs")

    acks = [make_ack(1, "3", "add")]
    ledgers.task_outbox(
        spark,
        write_landed_tables(
            tmp_path / "added", **make_portfolio_tables(write_acks=acks)
        ),
        settings,
    )
    assert (read_outbox("phase"), read_outbox("task")) == ([(5001, [1, 3, 13])], [])

    acks += [
        make_ack(2, "3", "phase", template_idx=3),
        make_ack(3, "3", "phase", "failed", template_idx=13),
    ]
    acks += [make_ack(4, "3", "task", template_idx=5)]
    acked_dir = write_landed_tables(
        tmp_path / "answered", **make_portfolio_tables(write_acks=acks)
    )
    state_counts = (
        ledgers.task_outbox(spark, acked_dir, next_day_settings(settings))
        .groupBy("send_state")
        .count()
    )
    assert collect_sorted_tuples(state_counts) == [
        ("blocked", 10),
        ("done", 2),
        ("failed", 1),
        ("ready", 9),
    ]
    assert (read_outbox("phase"), read_outbox("task")) == (
        [(5001, [1, 3, 13])],
        [(5002, [4, *range(6, 13)])],
    )

    request_json = (
        get_output_table(spark, settings, "task_outbox", Outbox)
        .read()
        .first()
        .request_json
    )
    first_cells = [{"columnId": 4, "value": "step 4"}]
    assert json.loads(request_json)[0] == {
        "parentId": 5002,
        "toBottom": True,
        "cells": first_cells,
    }


def test_failed_single_row_retry_is_not_requeued(spark, tmp_path, settings):
    acks = [make_ack(n, "3", "task", "failed", template_idx=n) for n in (4, 5, 6)]
    acks += [
        make_ack(7, "3", "task", "failed", 4, batch_no=1),
        make_ack(8, "3", "task", "success", 5, 2),
    ]
    data_dir = write_landed_tables(tmp_path, write_acks=acks)
    for run_settings in (settings, next_day_settings(settings)):
        assert collect_sorted_tuples(
            ledgers.requeue_failed(spark, data_dir, run_settings), "template_idx"
        ) == [(6,)]
    assert get_output_table(spark, settings, "retry_outbox", Outbox).read().count() == 1


def test_retries_are_enqueued_once_with_sheet_parent_and_cells(
    spark, tmp_path, settings
):
    acks = [make_ack(1, "3", "add"), make_ack(2, "3", "phase", template_idx=3)]
    acks += [
        make_ack(10 + n, "3", "task", "failed", template_idx=n) for n in (5, 4, 14, 23)
    ]
    acks += [
        make_ack(50 + n, "3", "task", None, template_idx=n, run_at=LATER)
        for n in (6, 7)
    ]
    data_dir = write_landed_tables(
        tmp_path / "first", **make_portfolio_tables(write_acks=acks)
    )
    requests = ledgers.retry_requests(spark, data_dir, settings)
    assert collect_sorted_tuples(
        requests, "template_idx", "retry_state", "sheet_id", "parent_row_id"
    ) == [
        (4, "ready", 9001, 5002),
        (5, "ready", 9001, 5002),
        (6, "other_run", None, None),
        (7, "other_run", None, None),
        (14, "blocked", None, None),
        (23, "unplanned", None, None),
    ]

    acks += [make_ack(70 + n, "3", "task", "failed", n, batch_no=1) for n in (5, 8)]
    rerun_dir = write_landed_tables(
        tmp_path / "later", **make_portfolio_tables(write_acks=acks)
    )
    ledgers.retry_requests(spark, rerun_dir, next_day_settings(settings))
    outbox_df = get_output_table(spark, settings, "retry_request_outbox", Outbox).read()
    assert [
        json.loads(text)
        for _, text in collect_sorted_tuples(outbox_df, "template_idx", "request_json")
    ] == [
        [
            {
                "parentId": 5002,
                "toBottom": True,
                "cells": [{"columnId": 4, "value": f"step {n}"}],
            }
        ]
        for n in (4, 5, 8)
    ]


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_retry_states_match_reference_sql(spark, data, request):
    data_dir = request.getfixturevalue(data)
    states = ledgers.retry_requests(spark, data_dir).drop("request_json")
    assert_matches_sql(states, plain_sql.build_statement("retry_states"), data_dir)


def test_run_summary_treats_missing_stages_as_empty(spark, tmp_path, settings):
    run = Run(spark, write_landed_tables(tmp_path, **make_portfolio_tables()), settings)
    claims.store_portfolios(run)
    assert collect_sorted_tuples(ledgers.summarize_stages(run)) == [
        (1, FETCHED_AT, *[0] * 12)
    ]
