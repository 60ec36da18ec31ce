"""Incrementally update the claim plan as outage records and sheet snapshots land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import with_columns_evaluated_once, is_in, literal
from wattledger.operators.claims import outages, planning
from wattledger.operators.claims.outages import CLAIM_KEY, LATEST_FIRST
from wattledger.operators.keyed import KeyFilter, keep_first_per_key, match
from wattledger.operators.sheets import trackers
from wattledger.run import Run
from wattledger.session import checkpoint, run_in_parallel
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.tables import GroupedTable, UpsertTable
from wattledger.sources.landing import SCHEMAS
from wattledger.sources.records import decode_records, filter_rejected_records
from wattledger.sources.sheets import column_id_by_title
from wattledger.streaming.base import Stream

_SHEET_KEYS = ["portfolio_id", "sheet_name"]
_LATEST_SHEET_ORDER = "fetched_at DESC, snapshot_id"


class ClaimPlanStream(Stream):
    """Builds the claim plan from the latest record per claim and latest sheets per portfolio.

    Each batch recomputes the plan for the portfolios it has records or sheets for, replacing all
    their previous rows. Each of these portfolios also gets a marker row with a null `claim_id`,
    which holds its `problem` and supersedes the previous plan even when the new one is empty.
    """

    name = "claim_plan_stream"
    feeds = {"outage_records": "fetch_id", "sheet_snapshots": "snapshot_id"}

    _PLAN = """
        portfolio_id bigint, claim_id string, origin string, write_kind string, sheet_row_id bigint,
        fetch_id bigint, tracker_snapshot_id bigint, archive_snapshot_id bigint, problem string"""

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.records = UpsertTable(
            self.folder / "records", CLAIM_KEY, prefer=[LATEST_FIRST]
        )
        self.sheets = UpsertTable(
            self.folder / "sheets", _SHEET_KEYS, prefer=[_LATEST_SHEET_ORDER]
        )
        self.rejects = UpsertTable(self.folder / "rejects", ["fetch_id"])
        self.plan = GroupedTable(self.folder / "plan", ["portfolio_id"])

    def apply(self, batch: DataFrame, label: str) -> None:
        unpruned = decode_records(
            self.rows_of(batch, "outage_records"), self.run.settings.records
        )
        decoded = checkpoint(outages.prune_decoded_records(unpruned, field_ids=()))
        records = outages.get_current_outages(decoded.drop("fields", "record_json"))
        sheets = self._claim_sheets(self.rows_of(batch, "sheet_snapshots"))
        portfolio_filter, *_ = run_in_parallel(
            self.run.spark,
            lambda: KeyFilter(batch, ["portfolio_id"]),
            lambda: self.records.upsert(records, label),
            lambda: self.sheets.upsert(sheets, label),
            lambda: self.rejects.upsert(filter_rejected_records(decoded), label),
        )
        plan = self._plan(
            portfolio_filter,
            portfolio_filter.among(self.records.read(records.schema)),
            checkpoint(
                portfolio_filter.among(self.sheets.read(SCHEMAS["sheet_snapshots"]))
            ),
        )
        self.plan.append(plan, label)
        self.warn(
            self.plan.read_label(label, self._PLAN),
            "problem",
            "portfolios cannot be synced",
        )

    def result(self) -> DataFrame:
        return self.plan.read(self._PLAN).filter("claim_id IS NOT NULL").drop("problem")

    def not_ready(self) -> DataFrame:
        """Return the portfolios that currently cannot be synced, with the reason in `problem`."""
        return self.plan.read(self._PLAN).select("portfolio_id", "problem").dropna()

    def _claim_sheets(self, snapshots: DataFrame) -> DataFrame:
        """Return the batch's latest claim sheets, pruned to the claim id cells."""
        layout = self.run.settings.sheets
        sheet_names = [
            layout.tracker_sheet,
            layout.archive_sheet,
            layout.template_sheet,
        ]
        claim_sheets = snapshots.filter(is_in("sheet_name", sheet_names))
        pruned = with_columns_evaluated_once(
            claim_sheets, key_id=column_id_by_title(literal(layout.claim_id))
        ).selectExpr(
            "* EXCEPT (sheet_rows, key_id)",
            """transform(sheet_rows, row -> struct(
                row.row_id AS row_id, filter(row.cells, cell -> cell.column_id = key_id) AS cells
            )) AS sheet_rows""",
        )
        return keep_first_per_key(pruned, _SHEET_KEYS, _LATEST_SHEET_ORDER)

    def _plan(
        self, portfolio_filter: KeyFilter, records: DataFrame, sheets: DataFrame
    ) -> DataFrame:
        layout = self.run.settings.sheets
        rules = self.run.settings.claims
        manual_claims = portfolio_filter.among(self.run.landed.table("manual_claims"))
        claims = outages.build_work_list(
            records, manual_claims, self.run.settings.eligibility, rules
        )
        portfolios = planning.check_portfolio_readiness(sheets, layout)
        claim_sheets = sheets.filter(
            is_in("sheet_name", [layout.tracker_sheet, layout.archive_sheet])
        )
        claim_keys = trackers.extract_claim_keys(claim_sheets, layout)
        writes = planning.select_planned_writes(
            planning.decide_actions(claims, portfolios, claim_keys, rules)
        )
        archives = sheets.filter(
            f"sheet_name = {literal(layout.archive_sheet)}"
        ).selectExpr("portfolio_id", "snapshot_id AS archive_snapshot_id")
        plan_rows = match(writes, archives, ["portfolio_id"]).selectExpr(
            *CLAIM_KEY,
            "origin",
            "write_kind",
            "sheet_row_id",
            "fetch_id",
            "snapshot_id AS tracker_snapshot_id",
            "archive_snapshot_id",
        )
        problems = planning.not_ready(portfolios, portfolio_filter.keys)
        marker_rows = portfolio_filter.keys.join(problems, "portfolio_id", "left")
        return plan_rows.unionByName(marker_rows, allowMissingColumns=True)


def stream_claim_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the landed outage records and sheets into the claim plan table and return the plan."""
    return ClaimPlanStream(Run(spark, data_dir, settings)).replay()
