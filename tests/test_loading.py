"""Tests for ingesting sheets and records from the source services' raw JSON."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from re import fullmatch
from urllib.parse import quote

import pytest

from tests.builders import FETCHED_AT, write_landed_tables, get_output_table
from tests.compare import collect_sorted_tuples
from wattledger.errors import InputError
from wattledger.plans import outages
from wattledger.settings import RecordFields
from wattledger.sources.json_text import JSON_NUMBER_PATTERN

# Maps snapshot field names to the sheet service's JSON keys, where they differ.
JSON_KEYS = {
    "sheet_id": "id",
    "sheet_name": "name",
    "sheet_columns": "columns",
    "sheet_rows": "rows",
    "column_type": "type",
    "column_index": "index",
    "row_id": "id",
    "row_no": "rowNumber",
    "parent_id": "parentId",
    "sibling_id": "siblingId",
    "raw_value": "value",
    "display_value": "displayValue",
}


def as_sent(value, name=None) -> str:
    if isinstance(value, list):
        return f"[{', '.join(map(as_sent, value))}]"
    if isinstance(value, dict):
        json_keys = JSON_KEYS | {"column_id": "id" if "title" in value else "columnId"}
        members = (
            f'"{json_keys.get(key, key)}": {as_sent(field_value, key)}'
            for key, field_value in value.items()
        )
        return "{" + ",\n".join(members) + "}"
    is_number = name == "raw_value" and fullmatch(JSON_NUMBER_PATTERN, value or "")
    return value if is_number else json.dumps(value, default=str)


def write_sheet_file(
    data_dir: Path,
    text: str,
    snapshot_id=1,
    portfolio_id=1,
    fetched_at=FETCHED_AT,
    name="a.json",
):
    partition_path = f"portfolio_id={portfolio_id}/fetched_at={quote(str(fetched_at))}/snapshot_id={snapshot_id}"
    (data_dir / "sheet_files" / partition_path).mkdir(parents=True, exist_ok=True)
    (data_dir / "sheet_files" / partition_path / name).write_text(text)


RENUMBERED_FIELDS = [
    ("3", "Record ID#", "recordid"),
    ("a", "Insurable", "text"),
    ("27", "Reported Date", "date"),
    ("42", "Estimated Cost", "currency"),
    ("7", "Technology", "choice"),
]
RECORD_JSON = '{"3": 12.50, "a": {"value": "yes"}, "27": 1738368000000, "42": "3e5", "7":"Wind","9":1}'


def test_record_ingest_parses_using_fetched_field_list(spark, tmp_path, settings):
    invalid_values_json = (
        f'{{"3": {{"value": {10**40 + 1}}}, "a": true, "27": "soon", "42": null}}'
    )
    payloads = [(1, RECORD_JSON), (1, RECORD_JSON), (2, invalid_values_json), (3, "{}")]
    records = [(fetch_id, 1, FETCHED_AT, payload) for fetch_id, payload in payloads]
    data_dir = write_landed_tables(
        tmp_path, outage_records=records, record_fields=RENUMBERED_FIELDS
    )
    values_df = outages.record_ingest(spark, data_dir, settings)
    columns = ["field_label", "text_value", "number_value", "time_value", "eligible"]
    assert collect_sorted_tuples(values_df, "fetch_id", *columns) == [
        (1, "Estimated Cost", None, 300_000, None, True),
        (1, "Insurable", "yes", None, None, True),
        (1, "Record ID#", "12.5", None, None, True),
        (1, "Reported Date", None, None, datetime(2025, 2, 1, tzinfo=UTC), True),
        (1, "Technology", "Wind", None, None, True),
        (2, "Estimated Cost", None, None, None, False),
        (2, "Insurable", "true", None, None, False),
        (2, "Record ID#", str(10**40 + 1), None, None, False),
        (2, "Reported Date", None, None, None, False),
    ]
    assert collect_sorted_tuples(values_df.select("claim_id").distinct()) == [
        (str(10**40 + 1),),
        ("12.5",),
    ]
    assert collect_sorted_tuples(
        get_output_table(spark, settings, "record_rejects").read(), "reason"
    ) == [("no_id",)]

    with pytest.raises(InputError, match="field list is missing"):
        outages.record_ingest(spark, write_landed_tables(tmp_path, record_fields=[]))


def test_field_ids_are_configurable(spark, tmp_path, settings):
    field_ids = RecordFields(
        "9", insurable="a", reported_at="27", repair_cost="42", technology="7"
    )
    data_dir = write_landed_tables(
        tmp_path, outage_records=[(1, 1, FETCHED_AT, RECORD_JSON)]
    )
    claims = outages.eligible_claims(
        spark, data_dir, replace(settings, records=field_ids)
    )
    assert collect_sorted_tuples(claims, "claim_id", "repair_cost") == [("1", 300_000)]
