"""Pure-Python reference implementation of the price sync, used to verify repeated and streaming syncs."""

from __future__ import annotations

from datetime import datetime
from math import isnan

NAME_COLUMNS = ("element_code", "plant_name", "plant_code")


def sync_price_history(schedule: list[dict], history: list[dict]) -> list[dict]:
    """Append the new rows from one sync to `history`, which is in insertion order, and return them."""
    entries_by_unit: dict[tuple, list[dict]] = {}
    for entry in history:
        entries_by_unit.setdefault(_unit_key(entry), []).append(entry)

    new_rows = []
    for price in sorted(schedule, key=lambda price: price["cell_order"]):
        entries = entries_by_unit.get(_unit_key(price), [])
        if any(
            entry["price_start_date"] == price["price_start_date"] for entry in entries
        ):
            continue
        latest_price = None if None in _unit_key(price) else _get_latest_price(entries)
        if (
            latest_price is None
            or isnan(latest_price)
            or abs(price["threshold_price"] - latest_price) > 0.001
        ):
            name_variants = {
                tuple(entry[column] for column in NAME_COLUMNS) for entry in entries
            }
            new_rows += [
                price | dict(zip(NAME_COLUMNS, names))
                for names in name_variants or [(None,) * 3]
            ]
    history += new_rows
    return new_rows


def _unit_key(row: dict) -> tuple:
    return row["portfolio_id"], row["global_plant_code"], row["subplant"]


def _get_latest_price(entries: list[dict]) -> float | None:
    sorted_entries = sorted(
        entries, key=lambda entry: entry["price_start_date"] or datetime.max
    )
    return sorted_entries[-1]["threshold_price"] if sorted_entries else None
