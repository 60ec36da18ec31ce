"""Build the cell payloads and sheet service requests for a claim plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.labels import claim_name_formula
from wattledger.functions.sql import array, with_columns_evaluated_once, exprs, literal
from wattledger.operators.claims.mapping import FieldMapping
from wattledger.operators.claims.outages import CLAIM_KEY
from wattledger.operators.keyed import match
from wattledger.operators.ordered import assign_batches
from wattledger.settings import ClaimRules, SheetLayout
from wattledger.sources.sheets import column_id_by_title

_SUBTASK_ROW_JSON = """to_json(struct(
    parent_row_id AS parentId,
    true AS toBottom,
    transform(cells, cell -> struct(
        cell.column_id AS columnId,
        cell.text_value AS value,
        cell.formula AS formula,
        IF(cell.link_url IS NULL, NULL, struct(cell.link_url AS url)) AS hyperlink)) AS cells))"""


def with_cells(
    plan: DataFrame,
    portfolios: DataFrame,
    mapping: FieldMapping,
    layout: SheetLayout,
    rules: ClaimRules,
) -> DataFrame:
    """Replace each planned claim's `details` with the `cells` to send to its tracker.

    Column titles missing from the tracker are dropped. Adds also get the claim name formula.
    """
    source_fields = mapping.source_fields
    index_by_title = {
        title: source_fields.index(source)
        for title, source in mapping.sources_by_title(layout, rules).items()
    }
    all_slots = array(
        f"""struct({column_id_by_title(literal(title), 'tracker_columns')} AS column_id,
            {literal(title)} AS title, int({literal(index)}) AS detail)"""
        for title, index in {**index_by_title, layout.task_name: None}.items()
    )
    valid_slots = f"filter({all_slots}, slot -> slot.column_id IS NOT NULL)"
    portfolio_slots = with_columns_evaluated_once(portfolios, slots=valid_slots).select(
        "portfolio_id", "slots"
    )
    cells_expr = f"""transform(
        filter(slots, slot -> slot.detail IS NOT NULL OR write_kind = 'add'),
        slot -> struct(
            slot.column_id AS column_id,
            slot.title AS title,
            details[slot.detail].text_value AS text_value,
            details[slot.detail].number_value AS number_value,
            IF(slot.detail IS NULL, {claim_name_formula(layout)}, NULL) AS formula))"""
    plan_with_slots = match(plan, portfolio_slots, ["portfolio_id"])
    return with_columns_evaluated_once(plan_with_slots, cells=cells_expr).drop(
        "details", "slots"
    )


def serialize_request_rows(payloads: DataFrame) -> DataFrame:
    """Serialize each claim's cells into a `json` column holding one row of a request body."""
    cell_expr = """struct(
        cell.column_id AS columnId,
        coalesce(CAST(cell.number_value AS variant), CAST(cell.text_value AS variant)) AS value,
        cell.formula AS formula)"""
    return payloads.selectExpr(
        *CLAIM_KEY,
        "write_kind",
        "sheet_id",
        "run_at",
        "origin = 'manual' AS is_manual",
        "size(cells) AS cell_count",
        f"to_json(struct(sheet_row_id AS id, transform(cells, cell -> {cell_expr}) AS cells)) AS json",
    )


def build_claim_requests(request_rows: DataFrame, rules: ClaimRules) -> DataFrame:
    """Batch the output of `serialize_request_rows` into requests, per tracker and write kind.

    Returns one row per request of up to `rules.batch_size` claims. Eligible claims are sorted
    first, then by claim id, so batching is deterministic for a given plan.
    """
    queue_keys = ["portfolio_id", "write_kind"]
    return (
        assign_batches(
            request_rows, queue_keys, ["is_manual", "claim_id"], rules.batch_size
        )
        .groupBy(*queue_keys, "batch_no", "sheet_id", "run_at")
        .agg(
            *exprs(
                "int(count(*)) AS row_count",
                "sum(cell_count) AS cell_count",
                "sort_array(collect_list(struct(position, claim_id, json))) AS members",
            )
        )
        .selectExpr(
            "* EXCEPT (members)",
            "members.claim_id AS claim_ids",
            "transform(members.json, json -> md5(json)) AS row_digests",
            "concat('[', array_join(members.json, ','), ']') AS request_json",
        )
    )


def build_incremental_requests(
    request_rows: DataFrame, queued: DataFrame, rules: ClaimRules
) -> DataFrame:
    """Build requests for the pending `request_rows`, continuing the batch numbers in `queued`.

    A queued add is never resent, since that would create a duplicate row. An update is resent only
    if it differs from the last one queued for its claim.
    """
    queue_keys = ["portfolio_id", "run_at", "write_kind"]
    last_digests = (
        queued.selectExpr(
            *queue_keys, "batch_no", "inline(arrays_zip(claim_ids, row_digests))"
        )
        .groupBy(*queue_keys, *exprs("claim_ids AS claim_id"))
        .agg(*exprs("max_by(row_digests, batch_no) AS last_digest"))
    )
    pending = request_rows.join(last_digests, [*queue_keys, "claim_id"], "left").filter(
        "last_digest IS NULL OR write_kind = 'update' AND last_digest != md5(json)"
    )
    batch_offsets = queued.groupBy(queue_keys).agg(
        *exprs("max(batch_no) + 1 AS first_free")
    )
    return match(
        build_claim_requests(pending, rules), batch_offsets, queue_keys, "left"
    ).selectExpr(
        "* EXCEPT (batch_no, first_free)",
        "batch_no + coalesce(first_free, 0) AS batch_no",
    )


def build_subtask_requests(subtasks: DataFrame) -> DataFrame:
    """Build one request per parent row, adding its child phases or tasks in template order."""
    member_expr = f"struct(template_idx, {_SUBTASK_ROW_JSON} AS json)"
    return (
        subtasks.groupBy(
            *CLAIM_KEY, "sheet_id", "run_at", "write_kind", "phase_idx", "parent_row_id"
        )
        .agg(*exprs(f"sort_array(collect_list({member_expr})) AS members"))
        .selectExpr(
            "* EXCEPT (members)",
            "members.template_idx AS template_idxs",
            "concat('[', array_join(members.json, ','), ']') AS request_json",
        )
    )


def build_retry_requests(
    retries: DataFrame, portfolios: DataFrame, subtasks: DataFrame
) -> DataFrame:
    """Return each retry with its `retry_state` and, if that is 'ready', its request payload.

    A retry is ready only if it belongs to the current tracker's run, is among the planned
    `subtasks`, and has an existing parent row.
    """
    run_keys = ["portfolio_id", "run_at"]
    subtask_keys = ["write_kind", "claim_id", "template_idx"]
    current_runs = portfolios.selectExpr(*run_keys, "true AS is_current")
    planned = subtasks.select(
        *run_keys, *subtask_keys, "sheet_id", "parent_row_id", "cells"
    )
    state_expr = """CASE
        WHEN is_current IS NULL THEN 'other_run'
        WHEN sheet_id IS NULL THEN 'unplanned'
        WHEN parent_row_id IS NULL THEN 'blocked'
        ELSE 'ready'
    END"""
    request_expr = f"""struct(sheet_id, parent_row_id, size(cells) AS cell_count,
        concat('[', {_SUBTASK_ROW_JSON}, ']') AS request_json)"""
    return (
        match(
            retries.join(planned, [*run_keys, *subtask_keys], "left"),
            current_runs,
            run_keys,
            "left",
        )
        .selectExpr("*", f"{state_expr} AS retry_state")
        .selectExpr("*", f"IF(retry_state = 'ready', {request_expr}, NULL) AS request")
        .select(*run_keys, *subtask_keys, "retry_no", "retry_state", "request.*")
    )
