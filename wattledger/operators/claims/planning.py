"""Plan the sync action for each open claim."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs, literal
from wattledger.operators.claims.outages import CLAIM_KEY
from wattledger.operators.keyed import match
from wattledger.settings import ClaimRules, SheetLayout
from wattledger.sources.sheets import RECENCY_ORDER


def check_portfolio_readiness(snapshots: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return one row per portfolio with its latest tracker header and any `problem` blocking a sync.

    `problem` is null for a ready portfolio. A tracker without the claim id column is not ready,
    because syncing it would add every claim again. `run_at` is when the tracker was fetched.
    """

    def has_sheet_name(name: str) -> str:
        return f"sheet_name = {literal(name)}"

    header_expr = "struct(snapshot_id, sheet_id, fetched_at AS run_at, sheet_columns AS tracker_columns)"
    has_key_column = (
        f"array_contains(tracker.tracker_columns.title, {literal(layout.claim_id)})"
    )
    return (
        snapshots.groupBy("portfolio_id")
        .agg(
            *exprs(
                f"max_by({header_expr}, IF({has_sheet_name(layout.tracker_sheet)}, {RECENCY_ORDER}, NULL)) AS tracker",
                f"any({has_sheet_name(layout.archive_sheet)}) AS has_archive",
                f"any({has_sheet_name(layout.template_sheet)}) AS has_template",
            )
        )
        .selectExpr(
            "portfolio_id",
            "tracker.*",
            f"""CASE
                WHEN tracker IS NULL THEN 'no_tracker'
                WHEN NOT has_archive THEN 'no_archive'
                WHEN NOT has_template THEN 'no_template'
                WHEN {has_key_column} IS NOT TRUE THEN 'no_key_column'
            END AS problem""",
        )
    )


def filter_ready_portfolios(portfolios: DataFrame) -> DataFrame:
    """Filter the output of `check_portfolio_readiness` to the portfolios that can be synced."""
    return portfolios.filter("problem IS NULL")


def not_ready(portfolios: DataFrame, claims: DataFrame) -> DataFrame:
    """Return portfolios that cannot be synced and why, including those with claims but no sheets."""
    return (
        portfolios.selectExpr("portfolio_id", "problem", "true AS has_sheets")
        .join(claims.select("portfolio_id").distinct(), "portfolio_id", "full")
        .selectExpr("portfolio_id", "IF(has_sheets, problem, 'no_sheets') AS problem")
        .filter("problem IS NOT NULL")
    )


def locate_claims(sheet_keys: DataFrame, rules: ClaimRules) -> DataFrame:
    """Return the tracker `sheet_row_id` and `archived` flag for each claim found on any sheet."""
    row_id_col = "last_row_id" if rules.last_row_wins else "first_row_id"
    return sheet_keys.groupBy(CLAIM_KEY).agg(
        *exprs(
            f"max(IF(sheet_role = 'tracker', {row_id_col}, NULL)) AS sheet_row_id",
            "any(sheet_role = 'archive') AS archived",
        )
    )


def decide_actions(
    claims: DataFrame, portfolios: DataFrame, sheet_keys: DataFrame, rules: ClaimRules
) -> DataFrame:
    """Add `action`, `sheet_row_id` and the tracker header columns to each claim in a work list.

    The action is 'update', 'add', or the reason the claim is skipped: 'not_found', 'not_ready' or
    'archived'.
    """
    located = claims.join(locate_claims(sheet_keys, rules), CLAIM_KEY, "left")
    trackers = filter_ready_portfolios(portfolios).select(
        "portfolio_id", "snapshot_id", "sheet_id", "run_at"
    )
    return match(located, trackers, ["portfolio_id"], "left").selectExpr(
        "* EXCEPT (archived)",
        """CASE
            WHEN fetch_id IS NULL THEN 'not_found'
            WHEN run_at IS NULL THEN 'not_ready'
            WHEN archived THEN 'archived'
            WHEN sheet_row_id IS NULL THEN 'add'
            ELSE 'update'
        END AS action""",
    )


def select_planned_writes(decisions: DataFrame) -> DataFrame:
    """Select the updates and adds from `decide_actions`, renaming `action` to `write_kind`."""
    return decisions.filter("action IN ('update', 'add')").withColumnRenamed(
        "action", "write_kind"
    )


def find_stale_rows(
    tracker_rows: DataFrame,
    claim_locations: DataFrame,
    outages: DataFrame,
    manual_listings: DataFrame,
) -> DataFrame:
    """Return the `tracker_rows` that receive no update, each with the first reason that applies.

    `outages` holds the current outages with their eligibility, and `manual_listings` holds the
    manually listed claims.
    """
    claim_reasons = (
        claim_locations.join(outages.select(*CLAIM_KEY, "eligible"), CLAIM_KEY, "left")
        .join(manual_listings, CLAIM_KEY, "left")
        .selectExpr(
            *CLAIM_KEY,
            "sheet_row_id",
            """CASE
                WHEN archived THEN 'archived'
                WHEN eligible IS NULL THEN 'no_record'
                WHEN NOT eligible AND manual_mentions IS NULL THEN 'not_open'
            END AS reason""",
        )
    )
    return (
        match(tracker_rows, claim_reasons, CLAIM_KEY)
        .selectExpr(
            "portfolio_id",
            "row_id",
            "claim_id",
            "IF(row_id = sheet_row_id, reason, 'duplicate') AS reason",
        )
        .filter("reason IS NOT NULL")
    )


def summarize_exposure(plan: DataFrame) -> DataFrame:
    """Aggregate cost and downtime of the planned claims by technology and month, with subtotals."""
    measures = {
        "claim_count": "count(*)",
        "new_claims": "count_if(write_kind = 'add')",
        "portfolio_count": "count(DISTINCT portfolio_id)",
        "total_cost": "sum(repair_cost)",
        "total_hours": "sum(downtime_hours)",
        "uncosted_claims": "count_if(repair_cost IS NULL)",
    }
    grain_expr = "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'technology' ELSE 'fleet' END"
    totals = (
        plan.selectExpr("*", "trunc(reported_at, 'month') AS report_month")
        .rollup("technology", "report_month")
        .agg(
            *exprs(
                f"{grain_expr} AS grain",
                *(f"{sql} AS {name}" for name, sql in measures.items()),
            )
        )
    )
    # A rollup over empty input has no grand total row, so union in a placeholder.
    fleet_placeholder = plan.sparkSession.sql("SELECT 'fleet' AS grain")
    return (
        totals.unionByName(fleet_placeholder, allowMissingColumns=True)
        .groupBy("grain", "technology", "report_month")
        .agg(*exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in measures)))
    )
