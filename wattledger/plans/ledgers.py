"""Jobs that process sheet service responses into ledgers, follow-up requests and run summaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.claims import answers, payloads, planning, settlement
from wattledger.operators.claims.outages import CLAIM_KEY
from wattledger.operators.sheets import templates
from wattledger.plans import claim_inputs
from wattledger.plans.claims import store_portfolios
from wattledger.plans.outages import store_open_claims
from wattledger.plans.trackers import store_claim_keys
from wattledger.run import Run
from wattledger.session import checkpoint, run_in_parallel
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.outbox import Outbox

# Read schemas for the stage tables, limited to the columns the run summary needs.
_WRITE_KEY_SCHEMA = "portfolio_id bigint, run_at timestamp, claim_id string"
_STAGE_SCHEMAS = {
    "claim_portfolios": "portfolio_id bigint, run_at timestamp, problem string",
    "open_claims": "portfolio_id bigint, fetch_id bigint",
    "sheet_claim_keys": "portfolio_id bigint, sheet_role string",
    "update_ledger": f"{_WRITE_KEY_SCHEMA}, write_kind string, status string, batch_no bigint",
    "add_ledger": f"{_WRITE_KEY_SCHEMA}, write_kind string, status string, batch_no bigint",
    "subtask_ledger": f"{_WRITE_KEY_SCHEMA}, subtasks_added bigint",
}


def claim_settle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the update and add ledgers, which record the final status of each planned write."""
    run = Run(spark, data_dir, settings)
    return _store_write_ledgers(run, claim_inputs.plan(run)).drop("run_at")


def claim_run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the latest sync and store one row of totals per participating portfolio."""
    run = Run(spark, data_dir, settings)
    claims, portfolios, claim_keys, _ = run.together(
        store_open_claims, store_portfolios, store_claim_keys, _store_subtask_ledger
    )
    decisions = planning.decide_actions(claims, portfolios, claim_keys, settings.claims)
    _store_write_ledgers(run, planning.select_planned_writes(decisions))
    return summarize_stages(run)


def claim_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the open claims that were filtered out at each step, failed, or were updated or added."""
    run = Run(spark, data_dir, settings)
    decisions = claim_inputs.get_sync_decisions(run).select(
        *CLAIM_KEY, "origin", "run_at", "action"
    )
    return settlement.build_claim_funnel(decisions, run.landed.table("write_acks"))


def subtask_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the template phases and tasks for each claim row created by the sheet service."""
    return _expand_subtasks(Run(spark, data_dir, settings)).selectExpr(
        *CLAIM_KEY,
        "template_idx",
        "claim_row_id",
        "outline_level",
        "phase_idx",
        "task_name",
        "size(cells) AS cell_count",
    )


def task_outbox(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the send state of each phase and task, and enqueue those that are ready.

    Rerun as acknowledgements arrive: a task becomes ready once its phase's row is confirmed.
    """
    run = Run(spark, data_dir, settings)
    states = run.store(
        "subtask_states",
        settlement.with_send_state(
            _expand_subtasks(run), run.landed.table("write_acks")
        ),
    )

    def enqueue_ready(write_kind: str) -> None:
        ready = states.filter(f"send_state = 'ready' AND write_kind = '{write_kind}'")
        outbox = Outbox(run.output / f"{write_kind}_outbox")
        dedup_keys = ["claim_id", "phase_idx", "parent_row_id"]
        run.write(
            outbox, outbox.unqueued(payloads.build_subtask_requests(ready), dedup_keys)
        )

    run_in_parallel(
        spark, partial(enqueue_ready, "phase"), partial(enqueue_ready, "task")
    )
    return states.select(
        *CLAIM_KEY,
        "template_idx",
        "write_kind",
        "parent_row_id",
        "send_state",
        "new_row_id",
    )


def requeue_failed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Requeue the rows of failed subtask batches, one per request, to isolate the bad rows."""
    run = Run(spark, data_dir, settings)
    retries = answers.select_rows_to_retry(run.landed.table("write_acks"))
    outbox = Outbox(run.output / "retry_outbox")
    run.write(
        outbox,
        outbox.unqueued(retries, ["claim_id", "template_idx", "failed_batch_no"]),
    )
    return retries


def retry_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enqueue retryable subtasks as single-row requests, and record why others cannot be retried.

    Requests are grouped by parent, in template order. A write is never enqueued twice.
    """
    run = Run(spark, data_dir, settings)
    acks = run.landed.table("write_acks")
    retries, subtasks = run_in_parallel(
        spark,
        lambda: answers.select_rows_to_retry(acks),
        lambda: settlement.with_send_state(_expand_subtasks(run), acks),
    )
    requests = run.store(
        "retry_requests",
        payloads.build_retry_requests(
            retries, claim_inputs.get_portfolio_status(run), subtasks
        ),
    )
    outbox = Outbox(run.output / "retry_request_outbox")
    ready = requests.filter("retry_state = 'ready'").drop("retry_state")
    run.write(outbox, outbox.unqueued(ready, ["sheet_id", "claim_id", "template_idx"]))
    return requests


def subtask_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the counts of created and failed phases and tasks for each added claim."""
    return _store_subtask_ledger(Run(spark, data_dir, settings))


def batch_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the size, attempt count, outcome and last error of each sheet service request."""
    return answers.summarize_batch_outcomes(
        Run(spark, data_dir, settings).landed.table("write_acks")
    )


def run_success_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each past claim run's totals and success rate from its acknowledgements alone."""
    return answers.compute_success_rates(
        Run(spark, data_dir, settings).landed.table("write_acks")
    )


def summarize_stages(run: Run) -> DataFrame:
    """Store the run summary built from the stage tables, treating missing tables as empty."""
    stage_tables = {
        name: run.table(name).read(schema) for name, schema in _STAGE_SCHEMAS.items()
    }
    summary = settlement.summarize_run(
        planning.filter_ready_portfolios(stage_tables["claim_portfolios"]),
        stage_tables["open_claims"],
        stage_tables["sheet_claim_keys"],
        stage_tables["update_ledger"].union(stage_tables["add_ledger"]),
        stage_tables["subtask_ledger"],
    )
    return run.store("claim_run_summary", summary)


def _store_write_ledgers(run: Run, plan: DataFrame) -> DataFrame:
    writes = plan.select(*CLAIM_KEY, "run_at", "write_kind", "sheet_row_id")
    reconciled = checkpoint(
        settlement.reconcile_writes(writes, run.landed.table("write_acks"))
    )

    def store_ledger(write_kind: str) -> DataFrame:
        return run.store(
            f"{write_kind}_ledger",
            reconciled.filter(f"write_kind = '{write_kind}'"),
            successful="count_if(status = 'success')",
            failed="count_if(status = 'failed')",
        )

    updates, adds = run_in_parallel(
        run.spark, partial(store_ledger, "update"), partial(store_ledger, "add")
    )
    return updates.union(adds)


def _store_subtask_ledger(run: Run) -> DataFrame:
    return run.store(
        "subtask_ledger",
        answers.count_created_subtasks(run.landed.table("write_acks")),
        total_subtasks="coalesce(sum(subtasks_added), 0)",
        subtasks_per_claim="coalesce(avg(subtasks_added), 0)",
    )


def _expand_subtasks(run: Run) -> DataFrame:
    plan = claim_inputs.plan(run).select(*CLAIM_KEY, "sheet_id", "run_at", "write_kind")
    parents = settlement.select_created_claims(
        settlement.reconcile_writes(plan, run.landed.table("write_acks"))
    )
    return templates.expand_subtasks(
        parents, claim_inputs.template_rows(run), run.settings.claims
    )
