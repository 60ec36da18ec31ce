"""Reconcile each price sheet with the price history as it lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.sql import exprs, literal
from wattledger.operators.keyed import KeyFilter, match
from wattledger.operators.ordered import PRECEDING_ROWS_FRAME
from wattledger.operators.prices import changes, schedule
from wattledger.operators.prices.in_turn import sync_sequentially
from wattledger.plans.prices import stored_history
from wattledger.run import Run
from wattledger.session import checkpoint, checkpoint_with_metrics, run_in_parallel
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.price_history import find_new_prices
from wattledger.sinks.tables import AppendTable, UpsertTable
from wattledger.sources.sheets import filter_snapshots_by_id
from wattledger.streaming.base import Stream, cached


class PriceStream(Stream):
    """Syncs price sheets in arrival order and appends each delta to the price history.

    A sheet is skipped unless it was fetched later than every preceding sheet of its portfolio. If
    an earlier batch contained a higher snapshot id for the portfolio, the sheet can no longer be
    applied in order; it is treated as the latest arrival and recorded in `out_of_order`.
    Initializing the stream imports the landed history, unless a stored history already exists.
    """

    name = "price_stream"
    feeds = {"sheet_snapshots": "snapshot_id"}
    is_ordered = True

    _HEADER = "portfolio_id bigint, fetched_at timestamp, snapshot_id bigint"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.history = stored_history(run)
        self.rejects = AppendTable(self.folder / "rejects")
        self.out_of_order = AppendTable(self.folder / "out_of_order")
        self.latest_fetches = UpsertTable(
            self.folder / "latest_fetches", ["portfolio_id"]
        )
        self.history.import_once(run.landed.table("price_history"))

    def apply(self, batch: DataFrame, label: str) -> None:
        layout = self.run.settings.sheets
        sheets = batch.filter(f"sheet_name = {literal(layout.price_sheet)}")
        headers, has_duplicates = _extract_headers(sheets)
        portfolio_filter = KeyFilter(headers, ["portfolio_id"])
        latest_fetches = checkpoint(
            portfolio_filter.among(self.latest_fetches.read(self._HEADER))
        )
        newer_sheets = filter_snapshots_by_id(
            sheets, _find_newer_snapshot_ids(headers, latest_fetches)
        )
        if has_duplicates:
            newer_sheets = newer_sheets.dropDuplicates(["snapshot_id"])
        with cached(schedule.price_cells(newer_sheets, layout)) as cells:
            run_in_parallel(
                self.run.spark,
                lambda: self._append(schedule.accepted(cells), portfolio_filter, label),
                lambda: self.rejects.write(schedule.rejected(cells), label),
                lambda: self._report_out_of_order(headers, latest_fetches, label),
            )
        # Update the high-water marks last, so a retried batch still treats its sheets as new.
        max_exprs = exprs(
            "max(fetched_at) AS fetched_at", "max(snapshot_id) AS snapshot_id"
        )
        updated_fetches = (
            headers.union(latest_fetches).groupBy("portfolio_id").agg(*max_exprs)
        )
        self.latest_fetches.upsert(updated_fetches, label)

    def result(self) -> DataFrame:
        appended = self.history.appended().filter("snapshot_id IS NOT NULL")
        return appended.select("snapshot_id", *changes.DELTA_COLUMNS)

    def _report_out_of_order(
        self, headers: DataFrame, latest_fetches: DataFrame, label: str
    ) -> None:
        max_ids = latest_fetches.selectExpr(
            "portfolio_id", "snapshot_id AS after_snapshot_id"
        )
        late_headers = match(headers, max_ids, ["portfolio_id"]).filter(
            "snapshot_id < after_snapshot_id"
        )
        self.out_of_order.write(late_headers.distinct(), label)
        written = self.out_of_order.read_label(label, late_headers.schema)
        self.warn(written, "snapshot_id", "price sheets landed out of order")

    def _append(
        self, prices: DataFrame, portfolio_filter: KeyFilter, label: str
    ) -> None:
        if not self.history.version_of(label):
            existing_keys, latest_prices = map(
                portfolio_filter.among, self.history.lookups()
            )
            new_prices = find_new_prices(prices, existing_keys)
            delta = sync_sequentially(
                new_prices, latest_prices, self.run.settings.price_tolerance
            )
            self.history.write(self.history.as_rows(delta), label)


def stream_price_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the landed sheets into the price history and return the rows appended per snapshot."""
    return PriceStream(Run(spark, data_dir, settings)).replay()


def _extract_headers(sheets: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed sheet headers and whether any snapshot id is duplicated.

    Spark does not apply column pruning to a micro-batch, so every scan decodes all cells again.
    """
    count_expr = "count(*) OVER (PARTITION BY snapshot_id) AS copies"
    headers, metrics = checkpoint_with_metrics(
        sheets.selectExpr("portfolio_id", "fetched_at", "snapshot_id", count_expr),
        repeated="count_if(copies > 1)",
    )
    return headers.drop("copies"), metrics["repeated"] > 0


def _find_newer_snapshot_ids(
    headers: DataFrame, latest_fetches: DataFrame
) -> DataFrame:
    """Return the ids of snapshots fetched later than all preceding ones in their portfolio.

    The window covers only this batch's headers and each portfolio's stored high-water mark.
    """
    window = f"PARTITION BY portfolio_id ORDER BY snapshot_id NULLS FIRST {PRECEDING_ROWS_FRAME}"
    return (
        headers.unionByName(
            latest_fetches.drop("snapshot_id"), allowMissingColumns=True
        )
        .selectExpr(
            "snapshot_id", f"fetched_at <= max(fetched_at) OVER ({window}) AS is_old"
        )
        .filter("is_old IS NOT TRUE")
    )
