"""Parse the task template, whose phases and tasks are copied under each new claim."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns_evaluated_once, is_in, literal
from wattledger.operators.keyed import match
from wattledger.settings import ClaimRules, SheetLayout
from wattledger.sources.sheets import (
    column_id_by_title,
    get_current_sheets,
    explode_sheet_rows,
    find_by_column_id,
)

# SQL expression for the kind of subtask that a template row is written as.
SUBTASK_KIND = "IF(outline_level = 1, 'phase', 'task')"


def build_outline(
    templates: DataFrame, layout: SheetLayout, rules: ClaimRules
) -> DataFrame:
    """Return one row per template row, with an outline level derived from its position.

    `outline_level` is 1 for a phase and 2 for a task, whose `phase_idx` is the nearest preceding
    phase. It is null for rows that are never copied: those after `rules.template_rows` or before
    the first phase.
    """
    preceding_phase_cases = " ".join(
        f"WHEN row_pos > {int(phase_row)} THEN {int(phase_row)}"
        for phase_row in sorted(rules.phase_rows)[::-1]
    )
    level_expr = f"""CASE
        WHEN row_pos NOT BETWEEN {int(min(rules.phase_rows))} AND {int(rules.template_rows)}
            THEN NULL
        WHEN {is_in('row_pos', rules.phase_rows)} THEN 1
        ELSE 2
    END"""
    return explode_sheet_rows(
        templates, raw={"task_name": layout.task_name}
    ).selectExpr(
        "* EXCEPT (row_pos, indent)",
        "row_pos AS template_idx",
        f"{level_expr} AS outline_level",
        f"IF({level_expr} = 2, CASE {preceding_phase_cases} END, NULL) AS phase_idx",
        "coalesce(indent, 0) AS indent",
        "coalesce(array_size(cells), 0) AS cell_count",
    )


def prepare_template_rows(
    snapshots: DataFrame, layout: SheetLayout, rules: ClaimRules
) -> DataFrame:
    """Return each current template's outline, with `cells` mapped to the portfolio's tracker.

    Cells are mapped to the tracker column with the same title; unmatched cells are dropped.
    `lacking_titles` lists the template titles that are missing from the tracker.
    """
    if rules.copy_template_values_only:
        has_content, formula_expr = "true", "string(NULL)"
    else:
        formula_expr = "IF(cell.formula != '', cell.formula, NULL)"
        has_content = (
            f"coalesce(cell.raw_value, {formula_expr}, cell.hyperlink.url) IS NOT NULL"
        )
    target_column = find_by_column_id("targets", "cell.column_id")
    cells_expr = f"""transform(
        filter(cells, cell -> {has_content} AND {target_column}.tracker_column_id IS NOT NULL),
        cell -> struct(
            {target_column}.tracker_column_id AS column_id,
            {target_column}.title AS title,
            coalesce(cell.raw_value, '') AS text_value,
            {formula_expr} AS formula,
            cell.hyperlink.url AS link_url))"""
    outline = build_outline(match_columns(snapshots, layout), layout, rules)
    return with_columns_evaluated_once(
        outline, copies=f"coalesce({cells_expr}, array())"
    ).selectExpr(
        "portfolio_id",
        "template_idx",
        "outline_level",
        "phase_idx",
        "task_name",
        "copies AS cells",
        "lacking_titles",
    )


def match_columns(snapshots: DataFrame, layout: SheetLayout) -> DataFrame:
    """Join current templates to their trackers, mapping columns to tracker IDs in `targets`."""
    sheets = get_current_sheets(snapshots, layout.tracker_sheet, layout.template_sheet)
    trackers = sheets.filter(
        f"sheet_name = {literal(layout.tracker_sheet)}"
    ).selectExpr("portfolio_id", "coalesce(sheet_columns, array()) AS tracker_columns")
    return (
        sheets.filter(f"sheet_name = {literal(layout.template_sheet)}")
        .join(trackers, "portfolio_id")
        .selectExpr(
            "* EXCEPT (tracker_columns)",
            f"""transform(sheet_columns, own -> struct(
                own.column_id AS column_id,
                own.title AS title,
                {column_id_by_title('own.title', 'tracker_columns')} AS tracker_column_id
            )) AS targets""",
            """array_except(coalesce(sheet_columns.title, array()), tracker_columns.title)
                AS lacking_titles""",
        )
    )


def expand_subtasks(
    claims: DataFrame, template_rows: DataFrame, rules: ClaimRules
) -> DataFrame:
    """Expand each claim to one row per phase and task in its portfolio's template.

    The fan-out is at most `rules.template_rows` rows per claim.
    """
    rows_to_copy = template_rows.filter("outline_level IS NOT NULL")
    if rules.require_template_columns:
        rows_to_copy = rows_to_copy.filter("size(lacking_titles) = 0")
    return match(claims, rows_to_copy.drop("lacking_titles"), ["portfolio_id"])
