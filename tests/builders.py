"""Test helpers for building small landed tables and injecting a failure at a chosen write."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger import Settings
from wattledger.folders import Location
from wattledger.sinks.tables import SnapshotTable, Table
from wattledger.sources.landing import SCHEMAS

FETCHED_AT = datetime(2025, 6, 4, 7, tzinfo=UTC)
EARLIER = FETCHED_AT - timedelta(days=1)
LATER = FETCHED_AT + timedelta(days=1)
JULY_START = datetime(2024, 7, 1, tzinfo=UTC)

RECORD_FIELDS = [
    ("3", "Record ID#", "recordid"),
    ("7", "Plant Name", "text"),
    ("16", "Technology", "choice"),
    ("18", "Unit Number", "text"),
    ("21", "Actual Start Date", "timestamp"),
    ("27", "Estimated Cost", "currency"),
    ("28", "Total Downtime", "duration"),
    ("30", "Root Cause", "rich-text"),
    ("34", "Latitude", "numeric"),
    ("35", "Longitude (lookup)", "numeric"),
    ("42", "Reported Date", "date"),
]


def make_arrow_table(schema: str, rows: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts (missing keys are null)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of a landed table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_landed_tables(data_dir: Path, **tables: Sequence[tuple | dict]) -> str:
    """Write the given landed tables to `data_dir` as Parquet and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_landed_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def make_sheet_snapshot(
    snapshot_id: int,
    sheet_name: str,
    titles: Sequence[str],
    rows: Sequence[Sequence[str | None]] = (),
    portfolio_id: int = 1,
    fetched_at: datetime = FETCHED_AT,
    parents: dict[int, int] | None = None,
) -> dict:
    """Build a sheet snapshot with column IDs starting at 1 and row IDs starting at 101."""
    return {
        "snapshot_id": snapshot_id,
        "portfolio_id": portfolio_id,
        "sheet_id": 9000 + portfolio_id,
        "sheet_name": sheet_name,
        "fetched_at": fetched_at,
        "sheet_columns": [
            {"column_id": i, "title": title} for i, title in enumerate(titles, 1)
        ],
        "sheet_rows": [
            {
                "row_id": row_id,
                "parent_id": (parents or {}).get(row_id),
                "cells": [
                    {"column_id": i, "raw_value": value}
                    for i, value in enumerate(row, 1)
                ],
            }
            for row_id, row in enumerate(rows, 101)
        ],
    }


def make_eligible_record(
    fetch_id: int,
    claim_id: str,
    portfolio_id: int = 1,
    site: str = "Mesa",
    changes: dict | None = None,
    fetched_at: datetime = FETCHED_AT,
) -> tuple:
    """Build an insured February 2025 wind outage record whose cost qualifies it as a claim.

    `changes` overrides the default values by field ID.
    """
    values = {
        3: claim_id,
        7: site,
        16: "Wind",
        27: 300000,
        41: "yes",
        42: 1738368000000,
    }
    values |= changes or {}
    record = json.dumps(
        {field_id: {"value": value} for field_id, value in values.items()}
    )
    return fetch_id, portfolio_id, fetched_at, record


def make_ack(
    ack_id,
    claim_id,
    kind,
    outcome="success",
    template_idx=None,
    batch_no=0,
    **overrides,
) -> dict:
    """Build a sheet service write acknowledgement. On success, `new_row_id` is 5000 + `ack_id`."""
    return {
        "ack_id": ack_id,
        "portfolio_id": 1,
        "run_at": FETCHED_AT,
        "claim_id": claim_id,
        "write_kind": kind,
        "template_idx": template_idx,
        "batch_no": batch_no,
        "attempt": 1,
        "outcome": outcome,
        "new_row_id": 5000 + ack_id if outcome == "success" else None,
        "processed_at": FETCHED_AT,
        **overrides,
    }


def samples(
    tag: str, *points: tuple[float, float | None], first_id: int = 1
) -> list[tuple]:
    """Build sensor samples from (seconds since 1 July 2024, reading) pairs.

    IDs are sequential, and each sample's receive time equals its event time.
    """
    readings = (
        (JULY_START + timedelta(seconds=offset), reading) for offset, reading in points
    )
    return [
        (sample_id, tag, ts, reading, ts)
        for sample_id, (ts, reading) in enumerate(readings, first_id)
    ]


def next_day_settings(settings: Settings) -> Settings:
    """Return a copy of the settings with `run_at` advanced by one day."""
    return replace(settings, run_at=settings.run_at + timedelta(days=1))


def get_output_table(
    spark: SparkSession, settings: Settings, name: str, table_cls=SnapshotTable
) -> Table:
    """Return the named table in the output directory."""
    return table_cls(Location(spark, settings.output_dir) / name)


def figures(settings: Settings, step: str) -> dict:
    """Load the metrics that the run recorded for the given step."""
    filename = f"{settings.run_at:%Y%m%d_%H%M%S}-{step}.json"
    return json.loads(Path(settings.output_dir, "run_metrics", filename).read_text())


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(
    table_name: str, *, after: bool = False, label: str | None = None
) -> Iterator[None]:
    """Raise `Stopped` just before the named table is written, or just after if `after` is set."""
    original_write = Table.write

    def failing_write(table: Table, df: DataFrame, write_label: str) -> bool:
        if not table.folder.path.endswith(f"/{table_name}") or label not in (
            None,
            write_label,
        ):
            return original_write(table, df, write_label)
        if after:
            original_write(table, df, write_label)
        raise Stopped(f"Stopped at {table_name}")

    with patch.object(Table, "write", failing_write):
        yield
