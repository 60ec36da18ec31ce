"""Reconcile a claim plan with the sheet service's acknowledgements (acks).

Acks are joined by claim key, never by position, so a failed batch affects only its own rows.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs
from wattledger.operators.claims.answers import IS_SUBTASK, RUN_KEY, get_final_acks
from wattledger.operators.claims.outages import CLAIM_KEY
from wattledger.operators.sheets.templates import SUBTASK_KIND

IS_SUCCESSFUL_ADD = "write_kind = 'add' AND status = 'success'"


def reconcile_writes(plan: DataFrame, acks: DataFrame) -> DataFrame:
    """Join each planned write to its final ack in the run. A missing ack counts as a failure."""
    join_keys = [*CLAIM_KEY, "run_at", "write_kind"]
    final_acks = get_final_acks(acks.filter("write_kind IN ('update', 'add')")).select(
        *join_keys, "succeeded", "batch_no", "new_row_id", "error_msg"
    )
    return plan.join(final_acks, join_keys, "left").selectExpr(
        *plan.columns,
        "IF(succeeded, 'success', 'failed') AS status",
        "succeeded IS NOT NULL AS answered",
        "batch_no",
        "new_row_id",
        "error_msg",
    )


def select_created_claims(reconciled: DataFrame) -> DataFrame:
    """Select the adds confirmed by the service, with the new row's id as `claim_row_id`."""
    return reconciled.filter(
        f"{IS_SUCCESSFUL_ADD} AND new_row_id IS NOT NULL"
    ).selectExpr(*CLAIM_KEY, "sheet_id", "run_at", "new_row_id AS claim_row_id")


def with_send_state(subtasks: DataFrame, acks: DataFrame) -> DataFrame:
    """Add each subtask's `write_kind`, `parent_row_id`, `send_state` and `new_row_id`.

    A task has no parent, and is 'blocked', until the service has confirmed its phase's row.
    """
    join_keys = [*CLAIM_KEY, "run_at", "write_kind", "template_idx"]
    final_acks = get_final_acks(acks.filter(IS_SUBTASK)).selectExpr(
        *join_keys, "succeeded", "IF(succeeded, new_row_id, NULL) AS new_row_id"
    )
    phase_row_id = """max(IF(write_kind = 'phase', new_row_id, NULL))
        OVER (PARTITION BY portfolio_id, claim_id, coalesce(phase_idx, template_idx))"""
    return (
        subtasks.selectExpr("*", f"{SUBTASK_KIND} AS write_kind")
        .join(final_acks, join_keys, "left")
        .selectExpr(
            "*",
            f"IF(write_kind = 'phase', claim_row_id, {phase_row_id}) AS parent_row_id",
        )
        .selectExpr(
            "* EXCEPT (succeeded)",
            """CASE
                WHEN succeeded THEN 'done'
                WHEN parent_row_id IS NULL THEN 'blocked'
                WHEN NOT succeeded THEN 'failed'
                ELSE 'ready'
            END AS send_state""",
        )
    )


def build_claim_funnel(decisions: DataFrame, acks: DataFrame) -> DataFrame:
    """Count open claims by portfolio, origin and outcome. Each claim is counted exactly once."""
    outcome_expr = """CASE
        WHEN write_kind NOT IN ('update', 'add') THEN write_kind
        WHEN status = 'failed' THEN 'failed'
        WHEN write_kind = 'update' THEN 'updated'
        ELSE 'added'
    END"""
    portfolio_total = "sum(claim_count) OVER (PARTITION BY portfolio_id)"
    return (
        reconcile_writes(decisions.withColumnRenamed("action", "write_kind"), acks)
        .groupBy("portfolio_id", "origin", *exprs(f"{outcome_expr} AS fate"))
        .agg(*exprs("count(*) AS claim_count"))
        .selectExpr("*", f"claim_count / {portfolio_total} AS portfolio_share")
    )


def summarize_run(
    ready_portfolios: DataFrame,
    claims: DataFrame,
    sheet_keys: DataFrame,
    reconciled: DataFrame,
    subtasks: DataFrame,
) -> DataFrame:
    """Return one row of totals per ready portfolio, from the write and subtask ledgers."""
    parents = subtasks.join(
        reconciled.filter(IS_SUCCESSFUL_ADD), [*RUN_KEY, "claim_id"], "left_semi"
    )
    facts = [
        claims.select("portfolio_id", "fetch_id"),
        sheet_keys.select("portfolio_id", "sheet_role"),
        reconciled.select("portfolio_id", "write_kind", "status"),
        reconciled.selectExpr(
            "portfolio_id", "write_kind AS batch_kind", "batch_no"
        ).distinct(),
        parents.select("portfolio_id", "subtasks_added"),
    ]
    return _union_and_aggregate(
        ready_portfolios,
        facts,
        "count(fetch_id) AS source_claims",
        "count_if(sheet_role = 'archive') AS archived_claims",
        "count_if(write_kind = 'update') AS updates",
        "count_if(write_kind = 'add') AS adds",
        "count_if(write_kind = 'update' AND status = 'success') AS successful_updates",
        "count_if(write_kind = 'update' AND status = 'failed') AS failed_updates",
        "count_if(write_kind = 'add' AND status = 'success') AS successful_adds",
        "count_if(write_kind = 'add' AND status = 'failed') AS failed_adds",
        "count(IF(batch_kind = 'update', batch_no, NULL)) AS update_batches",
        "count(IF(batch_kind = 'add', batch_no, NULL)) AS add_batches",
        "coalesce(sum(subtasks_added), 0) AS subtasks_added",
        "count_if(subtasks_added > 0) AS parents_with_subtasks",
    )


def summarize_writes(
    ready_portfolios: DataFrame, decisions: DataFrame, subtasks: DataFrame
) -> DataFrame:
    """Return one row of totals per ready portfolio, assuming all of the run's writes succeed."""
    facts = [
        decisions.select("portfolio_id", "fetch_id", "action"),
        subtasks.select("portfolio_id", "template_idx"),
    ]
    return _union_and_aggregate(
        ready_portfolios,
        facts,
        "count(fetch_id) AS source_claims",
        "count_if(action = 'not_found') AS claims_not_found",
        "count_if(action = 'archived') AS skipped_as_archived",
        "count_if(action = 'update') AS updates",
        "count_if(action = 'add') AS adds",
        "count(template_idx) AS subtasks_added",
    ).selectExpr(
        "*", "coalesce(try_divide(subtasks_added, adds), 0) AS subtasks_per_add"
    )


def _union_and_aggregate(
    ready_portfolios: DataFrame, facts: list[DataFrame], *agg_exprs: str
) -> DataFrame:
    """Union tables with different schemas and aggregate them once, avoiding a join per table."""
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return (
        reduce(union_by_name, facts, ready_portfolios.select(RUN_KEY))
        .groupBy("portfolio_id")
        .agg(*exprs("max(run_at) AS run_at", *agg_exprs))
        .filter("run_at IS NOT NULL")
    )
