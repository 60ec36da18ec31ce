"""Upsert planned writes into a tracker that is stored as a table.

The table has one row per tracker row, with its cells nested, so an upsert joins rows rather than
cells. Rows without an id from the sheet service get a deterministic key derived from the claim and
template position, which makes applying a plan idempotent. `row_order` is the tracker's sort key:
original rows first, then the added claims, each followed by its phases and tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from wattledger.functions.numbers import parse_double
from wattledger.functions.sql import literal
from wattledger.operators.claims.outages import CLAIM_KEY
from wattledger.operators.keyed import broadcast_if_small, match
from wattledger.sources.sheets import explode_sheet_rows, find_by_column_id

# A number within this tolerance of the cell's current value is treated as unchanged.
NUMBER_TOLERANCE = 0.000001

_ROW_KEY = ["portfolio_id", "row_key"]


def to_tracker_table(snapshots: DataFrame) -> DataFrame:
    """Convert tracker snapshots to the schema of the stored tracker table."""
    cells_expr = _cells_expr(text="cell.raw_value", link="cell.hyperlink.url")
    return explode_sheet_rows(snapshots).selectExpr(
        "portfolio_id",
        "string(row_id) AS row_key",
        "snapshot_id",
        "string(parent_id) AS parent_key",
        f"{_row_order_expr('timestamp(NULL)', 'string(NULL)', 'row_pos')} AS row_order",
        f"coalesce({cells_expr}, array()) AS cells",
    )


def compute_next_headers(
    stored_headers: DataFrame,
    portfolios: DataFrame,
    writes: Sequence[DataFrame],
    n_buckets: int,
) -> DataFrame:
    """Compute each tracker's header after a sync, with `is_touched` and `is_fresh` flags.

    A fresh tracker is rebuilt from its current snapshot and always counts as touched. Any other
    tracker is touched only if its `writes` differ from the previous ones, since writes are
    idempotent. A stored tracker keeps its bucket, and is left unchanged while its portfolio has a
    `problem`, even if new data has landed.
    """
    row_hashes = (
        df.selectExpr(
            "portfolio_id", "CAST(xxhash64(to_json(struct(*))) AS decimal(28)) AS hash"
        )
        for df in writes
    )
    digests = reduce(DataFrame.union, row_hashes).groupBy("portfolio_id").sum("hash")
    incoming_headers = (
        portfolios.filter("snapshot_id IS NOT NULL")
        .selectExpr(
            "portfolio_id", "snapshot_id AS new_id", "problem IS NULL AS is_ready"
        )
        .join(digests.toDF("portfolio_id", "new_digest"), "portfolio_id", "left")
    )
    is_fresh = "snapshot_id IS NULL OR (is_ready AND snapshot_id != new_id) IS TRUE"
    is_touched = f"{is_fresh} OR (is_ready AND NOT digest <=> new_digest) IS TRUE"
    return stored_headers.join(incoming_headers, "portfolio_id", "full").selectExpr(
        "portfolio_id",
        f"IF({is_fresh}, new_id, snapshot_id) AS snapshot_id",
        f"IF({is_touched}, new_digest, digest) AS digest",
        f"coalesce(bucket, int(pmod(xxhash64(portfolio_id), {int(n_buckets)}))) AS bucket",
        f"{is_fresh} AS is_fresh",
        f"{is_touched} AS is_touched",
    )


def apply_writes(
    tracker: DataFrame,
    payloads: DataFrame,
    subtasks: DataFrame,
    added_at: datetime,
    synced_before: DataFrame | None = None,
) -> DataFrame:
    """Upsert the claim `payloads` into the tracker and insert the `subtasks` of added claims.

    A payload overwrites only the cells it contains, so manually maintained cells are preserved. A
    phase or task is inserted only if it does not exist yet. No row is deleted or moved. Both
    inputs carry the `snapshot_id` of their tracker, and `payloads` is read twice.

    Rows loaded directly from a snapshot cannot have been added by a sync. Pass the remaining rows
    of `tracker` as `synced_before` to limit the lookup of existing phases and tasks to those rows.
    """

    def new_row_key(template_idx: str) -> str:
        return f"concat('new/', {template_idx}, '/', claim_id)"

    def to_writes(
        df: DataFrame, row_key: str, parent_key: str, position: str, cells: str
    ) -> DataFrame:
        return df.selectExpr(
            "portfolio_id",
            f"{row_key} AS row_key",
            f"""struct(
                snapshot_id,
                {parent_key} AS parent_key,
                {_row_order_expr(literal(added_at), 'claim_id', position)} AS row_order,
                {cells} AS cells
            ) AS written""",
        )

    claim_row_key = f"coalesce(string(sheet_row_id), {new_row_key('0')})"
    claim_writes = to_writes(
        payloads,
        claim_row_key,
        "string(NULL)",
        "0",
        _cells_expr(figure="cell.number_value"),
    )
    subtask_writes = to_writes(
        subtasks,
        new_row_key("template_idx"),
        new_row_key("coalesce(phase_idx, 0)"),
        "template_idx",
        _cells_expr(link="cell.link_url"),
    )
    existing_rows = tracker if synced_before is None else synced_before
    new_subtasks = subtask_writes.join(
        existing_rows.filter("startswith(row_key, 'new/')"), _ROW_KEY, "left_anti"
    )
    return _upsert_claims(tracker, claim_writes).unionByName(
        new_subtasks.select(*_ROW_KEY, "written.*")
    )


def explode_non_empty_cells(tracker: DataFrame) -> DataFrame:
    """Explode a stored tracker into one row per cell that has a value, a formula or a link."""
    content_cols = ["text_value", "number_value", "formula", "link_url"]
    return (
        tracker.selectExpr(*_ROW_KEY, "parent_key", "inline(cells)")
        .dropna(how="all", subset=content_cols)
        .select(*_ROW_KEY, "column_id", "parent_key", *content_cols)
    )


def find_changed_cells(payloads: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the cells of the planned updates whose values differ from the tracker snapshots."""
    current_rows = explode_sheet_rows(snapshots).selectExpr(
        "portfolio_id",
        "row_id AS sheet_row_id",
        "arrays_zip(cells.column_id, cells.raw_value) AS held",
    )
    is_close = f"abs(number_value - {parse_double('old_value')}) <= {literal(NUMBER_TOLERANCE)}"
    return (
        payloads.filter("write_kind = 'update'")
        .join(current_rows, ["portfolio_id", "sheet_row_id"])
        .selectExpr(*CLAIM_KEY, "sheet_row_id", "held", "inline(cells)")
        .selectExpr(
            *CLAIM_KEY,
            "column_id",
            "sheet_row_id",
            "title",
            f"{find_by_column_id('held', 'column_id')}.raw_value AS old_value",
            "text_value",
            "number_value",
        )
        .filter(f"(text_value = old_value OR {is_close}) IS NOT TRUE")
        .selectExpr("*", "IF(old_value != '', 'overwrite', 'fill') AS change_kind")
    )


def _upsert_claims(tracker: DataFrame, claim_writes: DataFrame) -> DataFrame:
    """Upsert claims, joining only the affected rows to their payloads. Other rows pass through."""
    write_keys = broadcast_if_small(claim_writes.select(_ROW_KEY))
    preserved_cells = "filter(cells, cell -> NOT array_contains(written.cells.column_id, cell.column_id))"
    upserted = claim_writes.join(
        match(tracker, write_keys, _ROW_KEY, "left_semi"), _ROW_KEY, "left"
    ).selectExpr(
        *_ROW_KEY,
        "coalesce(snapshot_id, written.snapshot_id) AS snapshot_id",
        "parent_key",
        "coalesce(row_order, written.row_order) AS row_order",
        f"concat(coalesce({preserved_cells}, array()), written.cells) AS cells",
    )
    return match(tracker, write_keys, _ROW_KEY, "left_anti").unionByName(upserted)


def _cells_expr(
    text: str = "cell.text_value", figure: str = "NULL", link: str = "NULL"
) -> str:
    return f"""transform(cells, cell -> struct(
        cell.column_id AS column_id,
        {text} AS text_value,
        double({figure}) AS number_value,
        cell.formula AS formula,
        string({link}) AS link_url))"""


def _row_order_expr(added_at: str, claim_id: str, position: str) -> str:
    return (
        f"struct({added_at} AS added_at, {claim_id} AS claim_id, {position} AS place)"
    )
