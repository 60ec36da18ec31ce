"""Sync multiple price sheets sequentially, in a single pass over their prices.

The rows a sheet appends depend on what earlier sheets appended, but only within a unit. Each unit's
sheets are therefore folded in order, while units are processed in parallel. The fold state holds
the unit's latest entry and its price changes so far (`turns`): each appended date, the snapshot
that appended it, and the price it was compared against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs
from wattledger.operators.keyed import match
from wattledger.operators.prices.changes import is_due, with_plant_names
from wattledger.operators.prices.history import ENTRY, KNOWN_UNIT, UNIT, UNIT_DATE
from wattledger.session import checkpoint, checkpoint_with_metrics

# Same sort order as `ENTRY`: the later entry compares greater.
_ENTRY_TYPE = (
    "struct<is_undated: boolean, day: timestamp_ntz, place: bigint, price: double>"
)
_PRICE_CHANGE_TYPE = (
    "struct<price_start_date: timestamp_ntz, snapshot_id: bigint, latest_price: double>"
)
_STATE_TYPE = f"struct<latest: {_ENTRY_TYPE}, turns: array<{_PRICE_CHANGE_TYPE}>>"


def sync_sequentially(
    new_prices: DataFrame,
    history: DataFrame,
    tolerance: float,
    sheets_per_fold: int = 2000,
) -> DataFrame:
    """Return all rows appended by syncing each snapshot's prices once, in `snapshot_id` order.

    The inputs are the same as for `due_prices`. Each portfolio's sheets are processed in batches of
    up to `sheets_per_fold`, which bounds the row size without affecting the result.
    """
    prices = checkpoint(new_prices)
    history = checkpoint(history)
    sheet_index = (
        "row_number() OVER (PARTITION BY portfolio_id ORDER BY snapshot_id) - 1"
    )
    batches, metrics = checkpoint_with_metrics(
        prices.select("portfolio_id", "snapshot_id")
        .distinct()
        .selectExpr(
            "snapshot_id", f"({sheet_index}) DIV {int(sheets_per_fold)} AS lap"
        ),
        last="coalesce(max(lap), 0)",
    )
    latest_entries = (
        history.filter(KNOWN_UNIT).groupBy(*UNIT).agg(*exprs(f"max({ENTRY}) AS latest"))
    )
    next_state = f"coalesce({_fold_sheets_expr(tolerance)}, state) AS state"
    if metrics["last"] == 0:
        # A single batch contains every sheet, and therefore every unit.
        states = checkpoint(
            _with_initial_state(
                _collect_sheets_by_unit(prices), latest_entries
            ).selectExpr(*UNIT, next_state)
        )
    else:
        states = _with_initial_state(prices.select(*UNIT).distinct(), latest_entries)
        for batch_no in range(metrics["last"] + 1):
            sheets = _collect_sheets_by_unit(
                prices.join(batches.filter(f"lap = {batch_no}"), "snapshot_id")
            )
            states = checkpoint(
                match(states, sheets, UNIT, "left").selectExpr(*UNIT, next_state)
            )
    price_changes = states.selectExpr(*UNIT, "inline(state.turns)")
    appended = match(prices, price_changes, [*UNIT_DATE, "snapshot_id"]).filter(
        is_due(tolerance)
    )
    return with_plant_names(appended, history)


def _with_initial_state(units: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Add each unit's initial `state`, before any sheet is applied."""
    return match(units, latest_entries, UNIT, "left").selectExpr(
        *units.columns, f"CAST(struct(latest, array()) AS {_STATE_TYPE}) AS state"
    )


def _collect_sheets_by_unit(prices: DataFrame) -> DataFrame:
    entry_expr = f"CAST(struct(false, price_start_date, cell_order, threshold_price) AS {_ENTRY_TYPE})"
    return (
        prices.groupBy(*UNIT, "snapshot_id")
        .agg(*exprs(f"collect_list({entry_expr}) AS offers"))
        .groupBy(*UNIT)
        .agg(*exprs("sort_array(collect_list(struct(snapshot_id, offers))) AS sheets"))
    )


def _fold_sheets_expr(tolerance: float) -> str:
    """Build the SQL expression that folds a unit's `sheets` into its `state`."""
    entries_to_append = f"""filter(sheet.offers, offer ->
        {is_due(tolerance, "offer.price", "so_far.latest.price")}
        AND NOT exists(so_far.turns, turn -> turn.price_start_date = offer.day))"""
    price_change = f"CAST(struct(offer.day, sheet.snapshot_id, so_far.latest.price) AS {_PRICE_CHANGE_TYPE})"
    next_state = f"""CAST(struct(
        IF({KNOWN_UNIT}, greatest(so_far.latest, array_max(due)), NULL),
        so_far.turns || array_distinct(transform(due, offer -> {price_change}))
    ) AS {_STATE_TYPE})"""
    merge_lambda = f"(so_far, sheet) -> transform(array({entries_to_append}), due -> {next_state})[0]"
    return f"aggregate(sheets, state, {merge_lambda})"
