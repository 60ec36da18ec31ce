from datetime import date

from tests.builders import LATER, make_sheet_snapshot

NAME, KEY = "Claim / Task Name", "Record #*"


def with_cell(snapshot, row_idx, column_idx, **fields):
    snapshot["sheet_rows"][row_idx]["cells"][column_idx] |= fields
    return snapshot


def test_current_tracker_uses_latest_fetch_with_lowest_id_as_tiebreaker(run_job):
    current_snapshot = make_sheet_snapshot(
        2, "Claim Tracker", ["Site*", KEY], [["Mesa", "12.0"], []], 1, LATER
    )
    other_snapshots = [
        make_sheet_snapshot(1, "Claim Tracker", "A", "a"),
        make_sheet_snapshot(3, "Claim Tracker", "A", "b", 1, LATER),
    ]
    snapshots = [
        with_cell(current_snapshot, 0, 1, display_value="12"),
        *other_snapshots,
    ]
    columns = ["row_pos", "row_no", "indent", "claim_id", "site", "task_owner"]
    assert run_job("tracker_rows", *columns, sheet_snapshots=snapshots) == [
        (1, 0, 0, "12", "Mesa", None),
        (2, 0, 0, None, None, None),
    ]


def test_progress_counts_leaf_tasks_and_ignores_invalid_due_dates(run_job):
    rows = [
        ["7", "Complete", "2020-01-01"],
        [None, "Complete"],
        [None, "Complete", "2025-01-01"],
        [None, "complete", "2025-02-30"],
        [None, None, "2025-06-01"],
        [None, "Open", "2025-5-1"],
    ]
    parents = {102: 101, 103: 102, 104: 102, 105: 101, 106: 101}
    tracker = make_sheet_snapshot(
        1, "Claim Tracker", [KEY, "Task Status", "Due Date"], rows, parents=parents
    )
    columns = [
        "row_id",
        "claim_id",
        "leaf_count",
        "complete_count",
        "complete_share",
        "next_due",
    ]
    assert run_job("claim_task_progress", *columns, sheet_snapshots=[tracker]) == [
        (101, "7", 4, 1, 0.25, date(2025, 6, 1)),
        (102, "7", 2, 1, 0.5, None),
    ]


def test_template_outline_level_is_derived_from_row_position(run_job):
    template = make_sheet_snapshot(
        1, "Task Template", [NAME], [[f"step {n}"] for n in range(1, 24)]
    )
    columns = ["template_idx", "outline_level", "phase_idx", "task_name"]
    outline = run_job("template_outline", *columns, sheet_snapshots=[template])
    assert [outline[n - 1] for n in (1, 2, 3, 12, 13, 14, 22, 23)] == [
        (1, 1, None, "step 1"),
        (2, 2, 1, "step 2"),
        (3, 1, None, "step 3"),
        (12, 2, 3, "step 12"),
        (13, 1, None, "step 13"),
        (14, 2, 13, "step 14"),
        (22, 2, 13, "step 22"),
        (23, None, None, "step 23"),
    ]


def test_populated_template_cells_map_to_tracker_columns(run_job):
    template = make_sheet_snapshot(
        1, "Task Template", "ABC", [["", None, "lacking", "stray"], [None, None]]
    )
    with_cell(template, 0, 1, formula="")
    with_cell(template, 1, 0, formula="=1")
    with_cell(template, 1, 1, hyperlink={"url": "u"})
    tracker = make_sheet_snapshot(2, "Claim Tracker", "cBA")
    assert run_job("template_cells", sheet_snapshots=[template, tracker]) == [
        (1, 1, 3, "A", "", None, None),
        (1, 2, 2, "B", "", None, "u"),
        (1, 2, 3, "A", "", "=1", None),
    ]


def test_only_children_and_grandchildren_of_first_claim_row_count_as_subtasks(run_job):
    rows = [
        ["7"],
        [None, "a"],
        [None, "b"],
        [None, "c"],
        [None, "D"],
        ["7"],
        [None, "d"],
    ]
    parents = {102: 101, 103: 102, 104: 103, 105: 101, 107: 106}
    snapshots = [
        make_sheet_snapshot(1, "Claim Tracker", [KEY, NAME], rows, parents=parents),
        make_sheet_snapshot(2, "Task Template", [NAME], [*"abcd", [None]]),
    ]
    assert run_job("missing_subtasks", sheet_snapshots=snapshots) == [
        (1, "7", 3, 101, 1, None, "c"),
        (1, "7", 4, 101, 2, 3, "d"),
    ]


def test_descendants_of_missing_parent_are_orphans(run_job):
    parents = {102: 101, 103: 102, 104: 999, 105: 104}
    tracker = make_sheet_snapshot(
        1, "Claim Tracker", [KEY], ["7", "8", [None], [""], "9"], parents=parents
    )
    assert run_job("tracker_tree", sheet_snapshots=[tracker]) == [
        (1, 101, 101, 0, [101], False, "7"),
        (1, 102, 101, 1, [101, 102], False, "7"),
        (1, 103, 101, 2, [101, 102, 103], False, "7"),
        (1, 104, 104, 0, [104], True, None),
        (1, 105, 104, 1, [104, 105], True, None),
    ]


def test_claim_name_is_stale_unless_it_exactly_matches_formula_result(run_job):
    rows = [
        ["1", "Mesa", "Hail", "Mesa -  Hail"],
        ["2", "Mesa", "Hail", "Mesa - Hail"],
        ["3", None, "Hail", None],
        ["0", "Mesa", "Hail", None],
        ["", "Mesa", "Hail", "old"],
        ["6", "a task", None, None],
    ]
    titles = [KEY, "Site*", "Accident Description", NAME]
    tracker = make_sheet_snapshot(1, "Claim Tracker", titles, rows, parents={106: 101})
    names = run_job(
        "claim_names", "row_id", "claim_name", "is_stale", sheet_snapshots=[tracker]
    )
    assert names == [
        (101, "Mesa -  Hail", False),
        (102, "Mesa -  Hail", True),
        (103, " -  Hail", True),
        (104, "", False),
        (105, "", True),
    ]
