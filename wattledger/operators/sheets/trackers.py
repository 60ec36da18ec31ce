"""Reading the claim tracker and archive: claim ids, names, and the tree of phases and tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.labels import claim_name
from wattledger.functions.sql import exprs, literal
from wattledger.operators.hierarchy import resolve_paths
from wattledger.operators.keyed import match
from wattledger.settings import SheetLayout
from wattledger.sources.sheets import get_current_sheets, explode_sheet_rows

COMPLETE_STATUS = "Complete"
_DUE_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ROW_KEY = ["portfolio_id", "row_id"]


def build_display_rows(trackers: DataFrame, layout: SheetLayout) -> DataFrame:
    """Flatten the trackers into a wide table of display values and outline positions."""
    display_columns = {
        "task_name": layout.task_name,
        "claim_id": layout.claim_id,
        "site": layout.site,
        "technology": layout.technology,
        "cost_text": layout.cost,
        "downtime_text": layout.downtime,
        "task_status": layout.task_status,
        "task_owner": layout.owner,
        "due_text": layout.due_date,
    }
    return explode_sheet_rows(trackers, shown=display_columns).selectExpr(
        *_ROW_KEY,
        "row_pos",
        "coalesce(row_no, 0) AS row_no",
        "coalesce(indent, 0) AS indent",
        "parent_id",
        *display_columns,
    )


def get_claim_sheets(snapshots: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the current tracker and archive sheets."""
    return get_current_sheets(snapshots, layout.tracker_sheet, layout.archive_sheet)


def extract_claim_rows(sheets: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return tracker and archive rows that have a claim ID, at any depth. IDs remain strings."""
    return (
        explode_sheet_rows(sheets, shown={"claim_id": layout.claim_id})
        .filter("claim_id != ''")
        .selectExpr(
            "portfolio_id",
            f"IF(sheet_name = {literal(layout.tracker_sheet)}, 'tracker', 'archive') AS sheet_role",
            "claim_id",
            "row_id",
            "row_pos",
        )
    )


def extract_claim_keys(sheets: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return one row per sheet and claim ID, with the first and last rows that contain it."""
    return (
        extract_claim_rows(sheets, layout)
        .groupBy("portfolio_id", "sheet_role", "claim_id")
        .agg(
            *exprs(
                "min_by(row_id, row_pos) AS first_row_id",
                "max_by(row_id, row_pos) AS last_row_id",
                "count(*) AS row_count",
            )
        )
    )


def check_row_names(trackers: DataFrame, layout: SheetLayout) -> DataFrame:
    """Compare each top-level row's displayed name with the result of the tracker's name formula."""
    display_columns = {
        "claim_id": layout.claim_id,
        "site": layout.site,
        "accident": layout.accident,
        "shown_name": layout.task_name,
    }
    expected_name = claim_name("claim_id", "site", "accident")
    return (
        explode_sheet_rows(trackers, shown=display_columns)
        .filter("parent_id IS NULL")
        .selectExpr(
            *_ROW_KEY, "claim_id", f"{expected_name} AS claim_name", "shown_name"
        )
        .selectExpr("*", "coalesce(shown_name, '') != claim_name AS is_stale")
    )


def build_row_hierarchy(trackers: DataFrame, layout: SheetLayout) -> DataFrame:
    """Resolve each row's root, depth, path and claim.

    A row is an orphan if its root references a parent that no longer exists.
    """
    rows = explode_sheet_rows(trackers, shown={"claim_id": layout.claim_id})
    # Top-level rows have no parent, so they join on their own ID to avoid skew on a null key.
    return (
        rows.selectExpr(
            *_ROW_KEY,
            "parent_id",
            "claim_id",
            "coalesce(parent_id, row_id) AS above_id",
        )
        .join(
            _resolve_parent_paths(trackers, layout),
            ["portfolio_id", "above_id"],
            "left",
        )
        .selectExpr(
            *_ROW_KEY,
            """IF(parent_id IS NULL OR row_path IS NULL,
                array(row_id), array_append(row_path, row_id)) AS row_path""",
            "coalesce(root, struct(parent_id, claim_id)) AS root",
        )
        .selectExpr(
            *_ROW_KEY,
            "row_path[0] AS root_row_id",
            "size(row_path) - 1 AS depth",
            "row_path",
            "root.parent_id IS NOT NULL AS is_orphan",
            "nullif(root.claim_id, '') AS claim_id",
        )
    )


def compute_task_progress(trackers: DataFrame, layout: SheetLayout) -> DataFrame:
    """Compute leaf task completion and the next due date for each row with children.

    Leaves are pre-aggregated per parent, and only those aggregates are rolled up to the ancestors.
    """
    is_complete = f"status <=> {literal(COMPLETE_STATUS)}"
    open_due_date = f"IF(NOT {is_complete} AND due RLIKE {literal(_DUE_DATE_PATTERN)}, try_cast(due AS date), NULL)"
    leaf_stats = (
        explode_sheet_rows(
            trackers, shown={"status": layout.task_status, "due": layout.due_date}
        )
        .join(_get_parent_ids(trackers), _ROW_KEY, "left_anti")
        .groupBy("portfolio_id", *exprs("parent_id AS above_id"))
        .agg(
            *exprs(
                "count(*) AS leaves",
                f"count_if({is_complete}) AS done",
                f"min({open_due_date}) AS due",
            )
        )
    )
    return (
        leaf_stats.join(
            _resolve_parent_paths(trackers, layout), ["portfolio_id", "above_id"]
        )
        .selectExpr(
            "*",
            "nullif(root.claim_id, '') AS claim_id",
            "posexplode(row_path) AS (depth, row_id)",
        )
        .groupBy(*_ROW_KEY, "claim_id", "depth")
        .agg(
            *exprs(
                "sum(leaves) AS leaf_count",
                "sum(done) AS complete_count",
                "sum(done) / sum(leaves) AS complete_share",
                "min(due) AS next_due",
            )
        )
    )


def find_missing_subtasks(
    trackers: DataFrame, outline: DataFrame, layout: SheetLayout
) -> DataFrame:
    """Find the named template rows missing from each tracked claim's children and grandchildren."""
    child_rows = explode_sheet_rows(
        trackers, raw={"task_name": layout.task_name}
    ).filter("parent_id IS NOT NULL")
    grandparent_lookup = child_rows.selectExpr(
        "portfolio_id", "row_id AS parent_id", "parent_id AS grandparent_id"
    )
    existing_subtasks = (
        child_rows.select("portfolio_id", "parent_id", "task_name")
        .join(grandparent_lookup, ["portfolio_id", "parent_id"], "left")
        .selectExpr(
            "portfolio_id",
            "task_name",
            "explode(array(parent_id, grandparent_id)) AS claim_row_id",
        )
        .distinct()
    )
    claims = extract_claim_keys(trackers, layout).selectExpr(
        "portfolio_id", "claim_id", "first_row_id AS claim_row_id"
    )
    subtask_columns = ["outline_level", "phase_idx", "task_name"]
    expected_subtasks = outline.filter(
        "outline_level IS NOT NULL AND task_name IS NOT NULL"
    ).select("portfolio_id", "template_idx", *subtask_columns)
    return (
        match(claims, expected_subtasks, ["portfolio_id"])
        .join(
            existing_subtasks,
            ["portfolio_id", "claim_row_id", "task_name"],
            "left_anti",
        )
        .select(
            "portfolio_id", "claim_id", "template_idx", "claim_row_id", *subtask_columns
        )
    )


def _get_parent_ids(trackers: DataFrame) -> DataFrame:
    return trackers.selectExpr(
        "portfolio_id", "explode(array_distinct(sheet_rows.parent_id)) AS row_id"
    )


def _resolve_parent_paths(trackers: DataFrame, layout: SheetLayout) -> DataFrame:
    """Resolve the path and root of parent rows only, keyed by `above_id`. Most rows are leaves."""
    parents = (
        explode_sheet_rows(trackers, shown={"claim_id": layout.claim_id})
        .select(*_ROW_KEY, "parent_id", "claim_id")
        .join(_get_parent_ids(trackers), _ROW_KEY, "left_semi")
    )
    return resolve_paths(parents, "portfolio_id").withColumnRenamed(
        "row_id", "above_id"
    )
