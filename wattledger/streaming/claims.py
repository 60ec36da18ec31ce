"""Incrementally update claims and write counts as outage records and write acks land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.claims import answers, outages, planning
from wattledger.operators.claims.outages import CLAIM_KEY, LATEST_FIRST
from wattledger.operators.keyed import keep_first_per_key, match, filter_by_keys
from wattledger.plans import claim_inputs
from wattledger.run import Run
from wattledger.session import checkpoint, run_in_parallel
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.tables import UpsertTable, LogTable
from wattledger.sources.records import decode_records, find_unusable_records
from wattledger.streaming.base import Stream


class ClaimStream(Stream):
    """Upserts the latest eligible or manually listed record for each claim.

    Eligibility is evaluated per record. The sheets and the manual claims list are reloaded
    whenever their landed files change.
    """

    name = "claim_stream"
    feeds = {"outage_records": "fetch_id"}

    _SHOWN = ("plant_name", "technology", "started_at", "repair_cost", "downtime_hours")
    _CLAIMS = """
        portfolio_id bigint, claim_id string, fetch_id bigint, fetched_at timestamp,
        sheet_row_id bigint, plant_name string, technology string, started_at timestamp,
        repair_cost double, downtime_hours double"""

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.claims = UpsertTable(
            self.folder / "claims", CLAIM_KEY, prefer=[LATEST_FIRST]
        )
        self.rejects = UpsertTable(self.folder / "rejects", ["fetch_id"])
        self._read_sheets()

    def apply(self, batch: DataFrame, label: str) -> None:
        if self._sheet_files() != self._files_read:
            self._read_sheets()
        run_in_parallel(
            self.run.spark,
            lambda: self.claims.upsert(self._taken(batch), label),
            lambda: self.rejects.upsert(
                find_unusable_records(batch, self.run.settings.records), label
            ),
        )

    def result(self) -> DataFrame:
        return self.claims.read(self._CLAIMS)

    def _taken(self, batch: DataFrame) -> DataFrame:
        decoded = decode_records(batch, self.run.settings.records).filter(
            "claim_id IS NOT NULL"
        )
        flagged = outages.with_eligibility(decoded, self.run.settings.eligibility)
        # Deduplicate before the join: only a claim's latest eligible record or latest ineligible
        # record can be selected.
        candidates = (
            keep_first_per_key(flagged, [*CLAIM_KEY, "eligible"], LATEST_FIRST)
            .join(self._known_claims, CLAIM_KEY, "left")
            .filter(
                "(eligible OR manual_mentions IS NOT NULL) AND archived IS NOT TRUE"
            )
        )
        latest = keep_first_per_key(candidates, CLAIM_KEY, LATEST_FIRST)
        return match(latest, self._ready, ["portfolio_id"], "left_semi").select(
            *CLAIM_KEY, "fetch_id", "fetched_at", "sheet_row_id", *self._SHOWN
        )

    def _sheet_files(self) -> list[tuple[int, int]]:
        return [
            self.run.landed.usage(table)
            for table in ("sheet_snapshots", "manual_claims")
        ]

    def _read_sheets(self) -> None:
        run, self._files_read = self.run, self._sheet_files()
        claim_locations = planning.locate_claims(
            claim_inputs.get_existing_claim_keys(run), run.settings.claims
        )
        manual_counts = outages.count_manual_listings(run.landed.table("manual_claims"))
        self._known_claims, self._ready = run_in_parallel(
            run.spark,
            lambda: checkpoint(claim_locations.join(manual_counts, CLAIM_KEY, "full")),
            lambda: checkpoint(
                planning.filter_ready_portfolios(
                    claim_inputs.get_portfolio_status(run)
                ).select("portfolio_id")
            ),
        )


class WriteLedgerStream(Stream):
    """Recomputes write counts for the runs affected by each batch of write acks."""

    name = "write_ledger_stream"
    feeds = {"write_acks": "ack_id"}

    _GROUP = (*answers.RUN_KEY, "write_kind")
    _COUNTS = """
        portfolio_id bigint, run_at timestamp, write_kind string, write_count bigint,
        successful_writes bigint, failed_writes bigint, retried_writes bigint,
        last_processed_at timestamp"""

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.states = LogTable(
            self.folder / "write_states", self._GROUP, partition_by=["day"]
        )
        self.counts = UpsertTable(self.folder / "counts", self._GROUP)

    def apply(self, batch: DataFrame, label: str) -> None:
        states = answers.write_states(batch).selectExpr("*", "date(run_at) AS day")
        self.states.append(states, label)
        batch_keys = batch.selectExpr(*self._GROUP, "date(run_at) AS day")
        stored_states = self.states.read(states.schema)
        affected_states = filter_by_keys(
            stored_states, batch_keys, batch_keys.columns, day="day"
        )
        self.counts.upsert(
            answers.count_writes(answers.merge_states(affected_states)), label
        )

    def result(self) -> DataFrame:
        return self.counts.read(self._COUNTS)


def stream_claim_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the landed outage records into the claim table and return its contents."""
    return ClaimStream(Run(spark, data_dir, settings)).replay()


def stream_write_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the landed write acks into per-run counts of successful, failed and retried writes."""
    return WriteLedgerStream(Run(spark, data_dir, settings)).replay()
