"""Claim sync jobs: plan updates and adds, then enqueue them or upsert them into a tracker table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import is_in
from wattledger.operators.claims import (
    fields,
    outages,
    payloads,
    planning,
    settlement,
    upsert,
)
from wattledger.operators.claims.mapping import FieldMapping
from wattledger.operators.claims.outages import CLAIM_KEY
from wattledger.operators.keyed import broadcast_if_small, match
from wattledger.operators.sheets import templates, trackers
from wattledger.plans import claim_inputs
from wattledger.plans.outages import (
    extract_and_quarantine,
    store_details,
    store_open_claims,
)
from wattledger.plans.trackers import store_claim_keys
from wattledger.run import Run, log
from wattledger.session import checkpoint, run_in_parallel
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.outbox import Outbox
from wattledger.sinks.trackers import TrackerTable
from wattledger.sources.sheets import (
    DISPLAY_FIELDS,
    filter_snapshots_by_id,
    get_current_sheets,
)

PLAN_COLUMNS = (*CLAIM_KEY, "origin", "write_kind", "sheet_row_id")
_SUBTASK_CONTENT_COLUMNS = ("template_idx", "phase_idx", "cells")


def claim_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the open, unarchived claims into updates to existing tracker rows and adds.

    Writes updates, adds and archived claims to separate tables, and reports the portfolios that
    cannot be synced.
    """
    run = Run(spark, data_dir, settings)
    claims, portfolios, claim_keys = run.together(
        store_open_claims, store_portfolios, store_claim_keys
    )
    decisions = planning.decide_actions(claims, portfolios, claim_keys, settings.claims)
    plan = planning.select_planned_writes(decisions).select(*PLAN_COLUMNS)
    updates, adds, *_ = run_in_parallel(
        spark,
        lambda: run.store("claims_to_update", plan.filter("write_kind = 'update'")),
        lambda: run.store("claims_to_add", plan.filter("write_kind = 'add'")),
        lambda: run.store(
            "claims_archived", decisions.filter("action = 'archived'").select(CLAIM_KEY)
        ),
        lambda: _report_not_ready(run, portfolios, claims),
    )
    return updates.union(adds)


def claim_payloads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cells that each planned update or add writes to its tracker."""
    return (
        _build_payloads(Run(spark, data_dir, settings))
        .selectExpr("*", "inline(cells)")
        .select(
            *CLAIM_KEY,
            "column_id",
            "write_kind",
            "sheet_row_id",
            "title",
            "text_value",
            "number_value",
            "formula",
        )
    )


def claim_cell_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the planned updates and return the tracker cells whose content would change."""
    run = Run(spark, data_dir, settings)
    sheets = get_current_sheets(
        run.landed.snapshots("raw_value"), settings.sheets.tracker_sheet
    )
    return upsert.find_changed_cells(_build_payloads(run), sheets)


def outbox_batches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Batch the planned writes into requests, and enqueue those not already in the outbox.

    If the plan has changed since the tracker was fetched, each add is still enqueued only once, and
    an update is enqueued only if its cells have changed. These incremental requests are numbered
    after the ones already queued.
    """
    run = Run(spark, data_dir, settings)
    request_rows = checkpoint(payloads.serialize_request_rows(_build_payloads(run)))
    requests = run.store(
        "claim_requests", payloads.build_claim_requests(request_rows, settings.claims)
    )
    outbox = Outbox(run.output / "claim_outbox")
    to_enqueue = requests
    if outbox.versions():
        to_enqueue = payloads.build_incremental_requests(
            request_rows, outbox.read(requests.schema), settings.claims
        )
    run.write(outbox, outbox.unqueued(to_enqueue, ["sheet_id", "batch_no"]))
    return requests.drop("run_at", "row_digests")


def claim_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full claim sync against the tracker table, and return the synced trackers' cells.

    Existing claims are updated, and new ones are added with subtasks copied from the task template.
    """
    return sync_claims(Run(spark, data_dir, settings)).tracker_cells


def claim_sync_legacy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the claim, phase and task rows that a sync writes under the legacy rules.

    For a duplicated claim the last row is updated, a manual listing takes precedence over
    eligibility, the last phase starts one row later, and a template is skipped if it has a column
    missing from the tracker.
    """
    rules = settings.claims.legacy()
    run = Run(spark, data_dir, replace(settings, claims=rules))
    portfolios, claim_keys, claims, _ = run.together(
        store_portfolios,
        store_claim_keys,
        _store_legacy_claims,
        _report_incompatible_templates,
    )
    decisions = planning.decide_actions(claims, portfolios, claim_keys, rules)
    plan = planning.select_planned_writes(decisions)
    subtasks = templates.expand_subtasks(
        plan.filter("write_kind = 'add'"), claim_inputs.template_rows(run), rules
    ).selectExpr(
        *CLAIM_KEY,
        "template_idx",
        f"{templates.SUBTASK_KIND} AS write_kind",
        "origin",
        "coalesce(phase_idx, 0) AS parent_idx",
    )
    planned_rows = run.store(
        "legacy_claim_plan",
        plan.selectExpr(
            *CLAIM_KEY, "0 AS template_idx", "write_kind", "origin", "sheet_row_id"
        ).unionByName(subtasks, allowMissingColumns=True),
    )
    summary = settlement.summarize_writes(
        planning.filter_ready_portfolios(portfolios),
        decisions,
        planned_rows.filter("template_idx > 0"),
    )
    run.store("legacy_claim_summary", summary)
    return planned_rows


def claim_cells_legacy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cells of the `claim_sync_legacy` rows; claim-level cells have `template_idx` 0.

    A field populates every column title it is mapped to, an object without text is rendered as
    JSON, and template cells are copied even when blank, but without their formulas.
    """
    rules = settings.claims.legacy()
    run = Run(spark, data_dir, replace(settings, claims=rules))
    claims = checkpoint(_build_payloads(run).select(*CLAIM_KEY, "write_kind", "cells"))
    adds = claims.filter("write_kind = 'add'").select(CLAIM_KEY)
    subtasks = templates.expand_subtasks(adds, claim_inputs.template_rows(run), rules)
    return claims.selectExpr(
        *CLAIM_KEY, "0 AS template_idx", "inline(cells)"
    ).unionByName(
        subtasks.selectExpr(*CLAIM_KEY, "template_idx", "inline(cells)"),
        allowMissingColumns=True,
    )


def stale_tracked_claims(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the tracker rows that a sync neither updates nor deletes, with the reason for each."""
    run = Run(spark, data_dir, settings)
    ready_portfolios = planning.filter_ready_portfolios(
        claim_inputs.get_portfolio_status(run)
    )
    sheets = filter_snapshots_by_id(
        run.landed.snapshots(*DISPLAY_FIELDS), ready_portfolios
    )
    return planning.find_stale_rows(
        trackers.extract_claim_rows(sheets, settings.sheets),
        planning.locate_claims(
            claim_inputs.get_existing_claim_keys(run), settings.claims
        ),
        outages.with_eligibility(
            claim_inputs.current_outages(run), settings.eligibility
        ),
        outages.count_manual_listings(run.landed.table("manual_claims")),
    )


def claim_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate repair cost and downtime of active claims by technology and month, with totals."""
    return planning.summarize_exposure(
        claim_inputs.plan(Run(spark, data_dir, settings))
    )


@dataclass(frozen=True)
class ClaimOutputs:
    """The persisted outputs of a claim sync."""

    details: DataFrame
    plan: DataFrame
    tracker_cells: DataFrame


def sync_claims(run: Run) -> ClaimOutputs:
    """Run the `claim_sync` steps, validating the mapping and sheets before writing the tracker."""
    rules = run.settings.claims
    layout = run.settings.sheets
    mapping = claim_inputs.field_mapping(run)
    if layout.claim_id not in mapping.sources_by_title(layout, rules):
        log.warning(
            "No field is mapped to %r, so added claims will show no id", layout.claim_id
        )
    extracted_claims, portfolios, claim_keys, template_rows = run.together(
        lambda run: extract_and_quarantine(run, mapping),
        store_portfolios,
        store_claim_keys,
        lambda run: run.store("template_rows", claim_inputs.template_rows(run)),
    )
    ready_portfolios = planning.filter_ready_portfolios(portfolios)
    decisions, details, _ = run_in_parallel(
        run.spark,
        lambda: run.store(
            "claim_actions",
            planning.decide_actions(
                extracted_claims, ready_portfolios, claim_keys, rules
            ),
        ),
        lambda: store_details(run, extracted_claims),
        lambda: _report_not_ready(run, portfolios, extracted_claims),
    )
    plan = planning.select_planned_writes(decisions)
    adds = plan.filter("write_kind = 'add'").select(*CLAIM_KEY, "snapshot_id")
    subtasks = templates.expand_subtasks(adds, template_rows, rules)
    claims = _with_cells(run, plan, ready_portfolios, mapping)
    summary = settlement.summarize_writes(ready_portfolios, decisions, subtasks)
    tracker, stored_plan, ready_ids = run_in_parallel(
        run.spark,
        lambda: _upsert_tracker(run, portfolios, claims, subtasks),
        lambda: run.store("claim_plan", plan.select(*PLAN_COLUMNS)),
        lambda: broadcast_if_small(ready_portfolios.select("portfolio_id")),
    )
    run.store("claim_sync_summary", summary)
    synced_rows = match(tracker, ready_ids, ["portfolio_id"], "left_semi")
    return ClaimOutputs(
        details, stored_plan, upsert.explode_non_empty_cells(synced_rows)
    )


def store_portfolios(run: Run) -> DataFrame:
    """Store each portfolio's tracker header and sync readiness."""
    return run.store(
        "claim_portfolios",
        claim_inputs.get_portfolio_status(run),
        not_ready="count(problem)",
    )


def _upsert_tracker(
    run: Run, portfolios: DataFrame, claims: DataFrame, subtasks: DataFrame
) -> DataFrame:
    """Upsert claims and subtasks into the tracker table, rewriting only the affected buckets.

    Writes are applied to the snapshots that the plan was built from, even if newer ones have landed.
    """
    table = TrackerTable(run.output / "claim_tracker")
    writes = run_in_parallel(
        run.spark,
        lambda: checkpoint(
            claims.select(*CLAIM_KEY, "snapshot_id", "sheet_row_id", "cells")
        ),
        lambda: checkpoint(
            subtasks.select(*CLAIM_KEY, "snapshot_id", *_SUBTASK_CONTENT_COLUMNS)
        ),
    )
    stored_headers = table.headers()
    n_buckets = run.settings.claims.tracker_buckets
    headers = broadcast_if_small(
        upsert.compute_next_headers(stored_headers, portfolios, writes, n_buckets)
    )
    (affected_buckets,) = (
        headers.filter("is_touched").selectExpr("collect_set(bucket)").first()
    )
    headers_to_rewrite = headers.filter(is_in("bucket", affected_buckets))
    fresh_headers = headers.filter("is_fresh")

    snapshots = run.landed.table("sheet_snapshots").join(
        fresh_headers, "snapshot_id", "left_semi"
    )
    retained_rows = match(
        table.read(buckets=affected_buckets),
        fresh_headers,
        ["portfolio_id"],
        "left_anti",
    )
    pending_writes = (
        match(df, headers.filter("is_touched"), ["portfolio_id"], "semi")
        for df in writes
    )
    base_rows = retained_rows.union(upsert.to_tracker_table(snapshots))
    merged_rows = upsert.apply_writes(
        base_rows, *pending_writes, run.run_at, synced_before=retained_rows
    )
    run.write(
        table,
        table.as_buckets(
            merged_rows, headers_to_rewrite.drop("is_fresh", "is_touched")
        ),
    )
    return table.read()


def _build_payloads(run: Run) -> DataFrame:
    mapping = claim_inputs.field_mapping(run)
    plan = claim_inputs.plan(run).select(*PLAN_COLUMNS, "sheet_id", "run_at", "fields")
    plan_with_details = fields.with_details(
        plan, mapping, run.settings.fields, run.settings.claims
    )
    return _with_cells(
        run, plan_with_details, claim_inputs.get_portfolio_status(run), mapping
    )


def _with_cells(
    run: Run, plan: DataFrame, portfolios: DataFrame, mapping: FieldMapping
) -> DataFrame:
    return payloads.with_cells(
        plan, portfolios, mapping, run.settings.sheets, run.settings.claims
    )


def _report_not_ready(run: Run, portfolios: DataFrame, claims: DataFrame) -> None:
    unready_portfolios = planning.not_ready(portfolios, claims)
    run.report(
        "portfolios_not_ready", unready_portfolios, "portfolios cannot be synced"
    )


def _store_legacy_claims(run: Run) -> DataFrame:
    claims = claim_inputs.work_list(run).select(*CLAIM_KEY, "origin", "fetch_id")
    return run.store("legacy_open_claims", claims)


def _report_incompatible_templates(run: Run) -> None:
    column_matches = templates.match_columns(
        run.landed.table("sheet_snapshots"), run.settings.sheets
    )
    incompatible = column_matches.select("portfolio_id", "lacking_titles").filter(
        "size(lacking_titles) > 0"
    )
    run.report(
        "unfit_templates",
        incompatible,
        "templates have a column that their tracker lacks",
    )
