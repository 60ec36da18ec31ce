"""Detect cell-level changes between consecutive snapshots of a sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.operators.ordered import with_adjacent_rows
from wattledger.sources.sheets import explode_sheet_columns, find_by_column_id


def detect_cell_edits(snapshots: DataFrame) -> DataFrame:
    """Return one row per cell whose raw value changed since the sheet's previous snapshot.

    Whole rows are joined and compared first, so unchanged cells are never shuffled individually.
    """
    snapshot_pairs = (
        with_adjacent_rows(
            snapshots.select("portfolio_id", "sheet_id", "fetched_at", "snapshot_id"),
            keys=["portfolio_id", "sheet_id"],
            order=["fetched_at", "snapshot_id"],
            block="date_trunc('minute', fetched_at)",
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "portfolio_id",
            "snapshot_id",
            "previous.snapshot_id AS previous_snapshot_id",
        )
    )

    def select_rows(snapshot_col: str, cells_col: str) -> DataFrame:
        cells_expr = (
            "transform(sheet_row.cells, cell -> struct(cell.column_id, cell.raw_value))"
        )
        return (
            snapshots.selectExpr(f"snapshot_id AS {snapshot_col}", "sheet_rows")
            .join(snapshot_pairs, snapshot_col)
            .selectExpr(*snapshot_pairs.columns, "explode(sheet_rows) AS sheet_row")
            .selectExpr(
                *snapshot_pairs.columns,
                "sheet_row.row_id",
                f"{cells_expr} AS {cells_col}",
            )
        )

    def select_titles(snapshot_col: str, title_col: str) -> DataFrame:
        columns_df = explode_sheet_columns(snapshots)
        return columns_df.selectExpr(
            f"snapshot_id AS {snapshot_col}", "column_id", f"title AS {title_col}"
        )

    edits = (
        select_rows("snapshot_id", "new_cells")
        .join(
            select_rows("previous_snapshot_id", "old_cells"),
            ["row_id", *snapshot_pairs.columns],
            "full",
        )
        .filter("NOT old_cells <=> new_cells")
        .selectExpr(
            "*",
            """explode(array_union(
                coalesce(old_cells.column_id, array()), coalesce(new_cells.column_id, array())
            )) AS column_id""",
        )
        .selectExpr(
            "* EXCEPT (old_cells, new_cells)",
            f"{find_by_column_id('old_cells', 'column_id')}.raw_value AS old_value",
            f"{find_by_column_id('new_cells', 'column_id')}.raw_value AS new_value",
        )
        .filter("NOT old_value <=> new_value")
    )
    previous_titles = select_titles("previous_snapshot_id", "old_title")
    return (
        edits.join(
            select_titles("snapshot_id", "new_title"),
            ["snapshot_id", "column_id"],
            "left",
        )
        .join(previous_titles, ["previous_snapshot_id", "column_id"], "left")
        .selectExpr(
            "snapshot_id",
            "row_id",
            "column_id",
            "portfolio_id",
            "previous_snapshot_id",
            "coalesce(new_title, old_title) AS title",
            "old_value",
            "new_value",
            """CASE
                WHEN old_value IS NULL THEN 'set'
                WHEN new_value IS NULL THEN 'cleared'
                ELSE 'edited'
            END AS change_kind""",
        )
    )
