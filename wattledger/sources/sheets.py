"""Flatten sheet snapshots into DataFrames of columns, rows and cells.

Each snapshot is a single nested row that includes its column list, so titles are resolved within
that row. Reading a sheet as a wide table therefore needs no join, pivot or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns_evaluated_once, exprs, is_in, literal
from wattledger.operators.keyed import broadcast_if_small

# The maximum is the current snapshot: latest fetch time, with ties broken by lowest snapshot id.
RECENCY_ORDER = "struct(fetched_at, ~snapshot_id)"

# Cell fields required by `cell_display_text`.
DISPLAY_FIELDS = ("raw_value", "display_value")

_ROW_FIELDS = ("row_id", "row_no", "parent_id", "sibling_id", "indent", "cells")


def get_current_sheets(snapshots: DataFrame, *sheet_names: str) -> DataFrame:
    """Return the latest snapshot of each named sheet for each portfolio.

    Only the narrow header columns are aggregated, to avoid shuffling the nested sheet contents.
    """
    named_snapshots = snapshots.filter(is_in("sheet_name", sheet_names))
    latest_ids = named_snapshots.groupBy("portfolio_id", "sheet_name").agg(
        *exprs(f"max_by(snapshot_id, {RECENCY_ORDER}) AS snapshot_id")
    )
    return filter_snapshots_by_id(named_snapshots, latest_ids)


def filter_snapshots_by_id(snapshots: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Semi-join snapshots to `selected_ids`, shuffling only if there are too many to broadcast."""
    ids = broadcast_if_small(selected_ids.select("snapshot_id"))
    return snapshots.join(ids, "snapshot_id", "left_semi")


def column_id_by_title(title_expr: str, columns_expr: str = "sheet_columns") -> str:
    """Return SQL for the id of the column whose title equals `title_expr`, or null if absent."""
    return f"get(filter({columns_expr}, listed -> listed.title = {title_expr}), 0).column_id"


def find_by_column_id(array_expr: str, column_id: str) -> str:
    """Return SQL for the element of a cell or column array with `column_id`, or null if absent."""
    return f"get({array_expr}, int(array_position({array_expr}.column_id, {column_id})) - 1)"


def cell_display_text(cell: str) -> str:
    """Return SQL for a cell's display value, falling back to its raw value."""
    return f"coalesce({cell}.display_value, {cell}.raw_value)"


def explode_sheet_columns(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet column, filling nulls with the sheet service's defaults."""
    return sheets.selectExpr(
        "*", "posexplode(sheet_columns) AS (position, listed)"
    ).selectExpr(
        "snapshot_id",
        "portfolio_id",
        "sheet_name",
        "listed.column_id",
        "position + 1 AS column_pos",
        "listed.title",
        "coalesce(listed.column_type, 'TEXT_NUMBER') AS column_type",
        "coalesce(listed.column_index, 0) AS column_index",
        "listed.formula",
    )


def explode_sheet_rows(
    sheets: DataFrame,
    raw: dict[str, str] | None = None,
    shown: dict[str, str] | None = None,
) -> DataFrame:
    """Return one row per sheet row, with the sheet-level columns, `row_pos` and the row's fields.

    `raw` and `shown` map extra output column names to sheet column titles, and extract the raw
    value and the display text respectively. A missing column or cell yields null.
    """
    raw, shown = raw or {}, shown or {}
    id_exprs = (
        f"{column_id_by_title(literal(title))} AS {name}_id"
        for name, title in (raw | shown).items()
    )
    rows = sheets.selectExpr("*", *id_exprs).selectExpr(
        "*", "posexplode(sheet_rows) AS (position, row)"
    )
    cell_exprs = {
        name: find_by_column_id("row.cells", f"{name}_id") for name in raw | shown
    }
    return with_columns_evaluated_once(rows, **cell_exprs).selectExpr(
        *(name for name in sheets.columns if name != "sheet_rows"),
        "position + 1 AS row_pos",
        *(f"row.{field}" for field in _ROW_FIELDS),
        *(f"{name}.raw_value AS {name}" for name in raw),
        *(f"{cell_display_text(name)} AS {name}" for name in shown),
    )


def explode_sheet_cells(sheets: DataFrame, *extra_fields: str) -> DataFrame:
    """Return one row per cell.

    A cell whose column is not in `sheet_columns` gets the title `Column_<id>` and a null position.
    """
    with_column_arrays = sheets.selectExpr(
        "*", "sheet_columns.column_id AS column_ids", "sheet_columns.title AS titles"
    )
    return (
        explode_sheet_rows(with_column_arrays)
        .selectExpr("*", "explode(cells) AS cell")
        .selectExpr(
            "*", "int(array_position(column_ids, cell.column_id)) AS column_pos"
        )
        .selectExpr(
            "snapshot_id",
            "row_id",
            "cell.column_id",
            "portfolio_id",
            "sheet_name",
            "row_pos",
            "nullif(column_pos, 0) AS column_pos",
            "coalesce(get(titles, column_pos - 1), concat('Column_', cell.column_id)) AS title",
            "cell.raw_value",
            f"{cell_display_text('cell')} AS shown_text",
            "cell.formula",
            "cell.hyperlink.url AS link_url",
            *(f"cell.{field}" for field in extra_fields),
        )
    )
