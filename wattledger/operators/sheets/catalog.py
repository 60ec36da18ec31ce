"""Catalog the available sheets and columns and validate them against the required layout."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs, is_in, literal
from wattledger.settings import SheetLayout
from wattledger.sources.sheets import (
    RECENCY_ORDER,
    explode_sheet_columns,
    get_current_sheets,
    explode_sheet_rows,
)


def resolve_sheets(snapshots: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the current snapshot for each portfolio and role, or nulls if there is none.

    `candidates` counts the sheets that have ever had the expected name; more than one is ambiguous.
    """
    expected_sheets = (
        snapshots.select("portfolio_id")
        .distinct()
        .selectExpr(
            "*", f"explode({literal(layout.roles)}) AS (sheet_role, sheet_name)"
        )
    )
    latest_snapshots = (
        snapshots.filter(is_in("sheet_name", layout.roles.values()))
        .groupBy("portfolio_id", "sheet_name")
        .agg(
            *exprs(
                f"max_by(struct(sheet_id, snapshot_id, fetched_at), {RECENCY_ORDER}) AS chosen",
                "count(DISTINCT sheet_id) AS candidates",
            )
        )
    )
    return expected_sheets.join(
        latest_snapshots, ["portfolio_id", "sheet_name"], "left"
    ).selectExpr(
        "portfolio_id",
        "sheet_role",
        "chosen.*",
        "concat('sheets/', chosen.sheet_id) AS sheet_path",
        "coalesce(candidates, 0) AS candidates",
    )


def find_missing_sheets(
    snapshots: DataFrame, required_names: Iterable[str]
) -> DataFrame:
    """Return one row per portfolio and required `sheet_name` that has no snapshot."""
    required_names = list(required_names)
    present_names_expr = f"collect_set(IF({is_in('sheet_name', required_names)}, sheet_name, NULL)) AS present"
    missing_names_expr = f"array_except({literal(required_names)}, present)"
    return (
        snapshots.groupBy("portfolio_id")
        .agg(*exprs(present_names_expr))
        .selectExpr("portfolio_id", f"explode({missing_names_expr}) AS sheet_name")
    )


def list_available_sheet_names(
    missing_sheets: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """List the existing sheet names of portfolios in `missing_sheets`, to help spot typos."""
    sheet_names = snapshots.select("portfolio_id", "sheet_name").distinct()
    return sheet_names.join(missing_sheets, "portfolio_id", "left_semi")


def find_missing_columns(
    sheets: DataFrame, required_titles: dict[str, Iterable[str]]
) -> DataFrame:
    """Return one row per sheet and missing `title`, given `required_titles` by sheet name."""
    titles_expr = "coalesce(sheet_columns.title, array())"
    return sheets.selectExpr(
        "portfolio_id",
        "sheet_name",
        f"explode(array_except({literal(required_titles)}[sheet_name], {titles_expr})) AS title",
    )


def describe_columns(
    snapshots: DataFrame, mapped_titles: Iterable[str], layout: SheetLayout
) -> DataFrame:
    """Return each snapshot's column metadata, including which claim sync writes populate each."""
    return explode_sheet_columns(snapshots).selectExpr(
        "snapshot_id",
        "column_id",
        "portfolio_id",
        "column_pos",
        "title",
        "column_type",
        "column_index",
        "coalesce(formula != '', false) AS has_formula",
        f"""CASE
            WHEN sheet_name != {literal(layout.tracker_sheet)} THEN NULL
            WHEN title = {literal(layout.task_name)} THEN 'add'
            WHEN {is_in('title', mapped_titles)} THEN 'both'
        END AS written_by""",
    )


def find_layout_problems(
    snapshots: DataFrame, mapped_titles: Iterable[str], layout: SheetLayout
) -> DataFrame:
    """Count layout problems in the current sheets by portfolio, role, problem and detail."""
    sheets = get_current_sheets(snapshots, *layout.roles.values())
    required_titles = {
        layout.price_sheet: [layout.internal_name, layout.plant_code, layout.subplant],
        layout.tracker_sheet: [layout.claim_id, layout.task_name, *mapped_titles],
        layout.archive_sheet: [layout.claim_id],
        layout.template_sheet: [layout.task_name],
    }
    rows = explode_sheet_rows(
        sheets.selectExpr("*", "coalesce(sheet_columns.column_id, array()) AS listed")
    )
    unknown_column_cells = rows.selectExpr(
        "*", "explode(cells.column_id) AS column_id"
    ).filter("NOT array_contains(listed, column_id)")
    missing_parents = (
        sheets.selectExpr(
            "portfolio_id", "sheet_name", "explode(sheet_rows.parent_id) AS row_id"
        )
        .filter("row_id IS NOT NULL")
        .groupBy("portfolio_id", "sheet_name", "row_id")
        .agg(*exprs("count(*) AS children"))
        .join(rows, ["portfolio_id", "sheet_name", "row_id"], "left_anti")
    )

    def to_problem_rows(
        df: DataFrame, problem: str, detail_expr: str, count_expr: str = "1L"
    ) -> DataFrame:
        role_by_sheet_name = {
            sheet_name: role for role, sheet_name in layout.roles.items()
        }
        return df.selectExpr(
            "portfolio_id",
            f"{literal(role_by_sheet_name)}[sheet_name] AS sheet_role",
            f"'{problem}' AS problem",
            f"string({detail_expr}) AS detail",
            f"{count_expr} AS occurrences",
        )

    missing_sheets = find_missing_sheets(snapshots, layout.roles.values())
    problem_dfs = [
        to_problem_rows(missing_sheets, "missing_sheet", "sheet_name"),
        to_problem_rows(
            find_missing_columns(sheets, required_titles), "missing_column", "title"
        ),
        to_problem_rows(unknown_column_cells, "unknown_column", "column_id"),
        to_problem_rows(missing_parents, "missing_parent", "row_id", "children"),
    ]
    return (
        reduce(DataFrame.union, problem_dfs)
        .groupBy("portfolio_id", "sheet_role", "problem", "detail")
        .agg(*exprs("sum(occurrences) AS occurrences"))
    )
