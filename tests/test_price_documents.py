import json
from dataclasses import replace
from datetime import datetime
from itertools import groupby
from math import isnan
from pathlib import Path
from random import Random

import pytest

from tests.builders import (
    Stopped,
    figures,
    write_landed_tables,
    read_landed_rows,
    make_sheet_snapshot,
    stop_at,
)
from tests.compare import rows_of, collect_sorted_tuples
from wattledger.folders import Location
from wattledger.plans.price_documents import (
    price_history_export,
    publish_price_documents,
)
from wattledger.sinks.history_documents import HISTORY_FIELD_TYPES, read_document_parts


def read_stored_documents(settings, table: str) -> dict[int, dict]:
    files = sorted(Path(settings.output_dir, table).glob("*/portfolio_id=*/part-*"))
    assert len(files) == len({file.parent.name for file in files})
    return {
        int(file.parent.name.split("=")[1]): json.loads(file.read_text())
        for file in files
    }


def expected_history_entries(data_dir: str) -> dict[int, list[dict]]:
    """Return the JSON objects expected in each portfolio's document, ordered by entry ID."""

    def to_json_object(entry: dict) -> dict:
        *identifiers, start_date, price = list(entry.values())[2:]
        start_date = start_date and start_date.isoformat(timespec="seconds")
        price = None if price is None or isnan(price) else price
        return dict(
            zip(HISTORY_FIELD_TYPES, [*identifiers, start_date, price], strict=True)
        )

    entries = read_landed_rows(data_dir, "price_history")
    entries.sort(key=lambda entry: (entry["portfolio_id"], entry["entry_id"]))
    by_portfolio = groupby(entries, key=lambda entry: entry["portfolio_id"])
    return {
        portfolio_id: [*map(to_json_object, group)]
        for portfolio_id, group in by_portfolio
    }


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_price_history_round_trips_through_documents(spark, data, request):
    data_dir = request.getfixturevalue(data)
    exported_df = price_history_export(spark, data_dir).orderBy("row_pos")
    actual = {}
    for row in rows_of(exported_df):
        portfolio_id, row_pos, *identifiers, start_date, price, date_text, row_json = (
            row.values()
        )
        actual.setdefault(portfolio_id, []).append(json.loads(row_json))
        assert row_pos == len(actual[portfolio_id])
        assert [*identifiers, date_text, price] == list(json.loads(row_json).values())
        assert start_date == (date_text and datetime.fromisoformat(date_text))
    assert actual == expected_history_entries(data_dir)


def test_large_history_is_written_as_one_splittable_document(
    spark, tmp_path, settings, conf
):
    conf({"spark.sql.files.maxPartitionBytes": "1m"})
    entries = [
        (-n, 1, None, 'a\r\n, "Rows": [', None, None, n, None, n / 7)
        for n in range(50_001)
    ]
    data_dir = write_landed_tables(tmp_path, price_history=[*entries, (1, 2)])
    exported_df = price_history_export(spark, data_dir, settings)
    assert read_stored_documents(settings, "price_history_documents") == {
        portfolio_id: {"Columns": HISTORY_FIELD_TYPES, "Rows": rows}
        for portfolio_id, rows in expected_history_entries(data_dir).items()
    }
    assert exported_df.filter("row_pos + subplant = 50001").count() == 50_001


def make_history_entry(plant_name, plant_code, month, price):
    values = [
        None,
        plant_name,
        plant_code,
        None,
        1,
        f"2025-{month:02d}-01T00:00:00",
        price,
    ]
    return dict(zip(HISTORY_FIELD_TYPES, values, strict=True))


def write_price_documents(base_dir: Path, documents: dict[int, str]) -> str:
    """Write the given documents, plus an identical price sheet for portfolios 1 to 3 only."""
    headers = ["Plant Code", "Subplant", "3/1/25", "2/1/25"]
    rows = [["GP1", "1", "12", "10"], ["GP2", "1", "7", "8"]]
    for portfolio_id, text in documents.items():
        partition_dir = base_dir / "price_documents" / f"portfolio_id={portfolio_id}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "table.json").write_text(text)
    sheets = [
        make_sheet_snapshot(n, "Price Thresholds", headers, rows, n) for n in (1, 2, 3)
    ]
    return write_landed_tables(base_dir, sheet_snapshots=sheets)


def test_resumed_publish_keeps_existing_rows_and_appends_new_prices_once(
    spark, tmp_path, settings
):
    existing = [
        make_history_entry("Ridge", "GP1", 1, 9) | {"Note": "kept"},
        make_history_entry("Mesa", "GP1", 1, 10),
    ]
    document = json.dumps({"Rows": existing, "Columns": {"b": 1, "a": [2]}}, indent=2)
    documents = {
        1: document,
        2: '{"Columns": "open"}',
        4: document,
        5: '{"Rows": null}',
    }
    data_dir = write_price_documents(tmp_path / "in", documents)
    with stop_at("published_price_documents", after=True), pytest.raises(Stopped):
        publish_price_documents(spark, data_dir, settings)
    published = read_stored_documents(settings, "published_price_documents")
    write_price_documents(
        tmp_path / "in", {n: json.dumps(doc) for n, doc in published.items()}
    )
    entries_df = publish_price_documents(spark, data_dir, settings)

    march = make_history_entry(None, "GP2", 3, 7)
    february = make_history_entry(None, "GP2", 2, 8)
    appended = [
        march,
        february,
        make_history_entry("Ridge", "GP1", 3, 12),
        make_history_entry("Mesa", "GP1", 3, 12),
    ]
    initial_rows = [
        make_history_entry(None, "GP1", 3, 12),
        march,
        make_history_entry(None, "GP1", 2, 10),
        february,
    ]
    assert read_stored_documents(settings, "published_price_documents") == {
        1: {"Columns": {"b": 1, "a": [2]}, "Rows": existing + appended},
        2: {"Columns": "open", "Rows": initial_rows},
        3: {"Columns": {}, "Rows": initial_rows},
    }
    unchanged_rows = collect_sorted_tuples(
        entries_df.filter("NOT is_new"), "portfolio_id", "row_pos", "plant_name"
    )
    assert unchanged_rows == [
        (1, 1, "Ridge"),
        (1, 2, "Mesa"),
        (4, 1, "Ridge"),
        (4, 2, "Mesa"),
    ]
    metrics = figures(settings, "price_publish")
    assert (metrics["rows_added"], metrics["total_rows"], entries_df.count()) == (
        12,
        16,
        16,
    )


@pytest.mark.parametrize("separator", ["\n,", ",\r\n  ", ","])
def test_fetched_document_is_split_across_tasks(
    spark, tmp_path, settings, conf, separator
):
    conf(
        {
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    # Disable coalescing and broadcasting, which would only apply to a document this small.
    conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    conf({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    rows = [json.dumps(make_history_entry("Ridge", "GP1", 1, n)) for n in range(3000)]
    document = f'{{"Columns": {{}}, "Rows": [{separator.join(rows)}]}}'
    publish_price_documents(
        spark, write_price_documents(tmp_path / "in", {4: document}), settings
    )
    files = Path(settings.output_dir, "price_document_parts").glob("*/part-*")
    parts_df = spark.read.parquet(*map(str, files))
    assert collect_sorted_tuples(parts_df, "row_pos", "json") == list(
        enumerate(["{}", *rows])
    )
    assert (
        parts_df.groupBy("_metadata.file_path").count().filter("count > 1500").isEmpty()
    )


def collect_document_parts(spark, base_dir: Path, documents: list[str]) -> list[tuple]:
    data_dir = write_price_documents(base_dir, dict(enumerate(documents)))
    return collect_sorted_tuples(
        read_document_parts(Location(spark, data_dir) / "price_documents")
    )


def test_document_parts_are_independent_of_split_boundaries(spark, tmp_path, conf):
    documents = [
        '{"Rows": [\n]}',
        '\n{"Columns": "open", "Rows":[\n\n {"a": 1.50} \n, {"b": "]}"}\n]}\n\n',
        '{"Rows": [\n{"a": 1}, {"a": 2}\n]}',
        '{"Rows": [\n{"a": 1},\n{"a": 2}\n,{"a": 3}\n]}',
        '{"Rows": [\n{"Rows": [\n{"a": 1}\n]}\n]}',
        '{"Rows": [\n{"a": 1}\n], "Columns": [\n]}',
        '{"Rows": [{"a": 1}]}',
    ]
    rng = Random(5)

    def make_value(depth):
        text = "".join(
            rng.choices(['"', "\\", *"{}[],é", '"Rows": [', "}]"], k=rng.randrange(9))
        )
        if not depth:
            return rng.choice([text, text, 1.5, None])
        return rng.choice(
            [text, [make_value(depth - 1)], {"Rows": [{text: make_value(depth - 1)}]}]
        )

    for _ in range(40):
        rows = [
            {make_value(0) or "": make_value(2), "n": n}
            for n in range(rng.randrange(30))
        ]
        fields = [
            ("Rows", rows),
            ("Columns", [{"a": make_value(2)}, {}]),
            ("More", {"b": {"c": 1}}),
        ]
        format_options = rng.choice([{"indent": 1}, {"separators": (",", ":")}])
        documents.append(
            json.dumps(
                dict(rng.sample(fields, 3)), ensure_ascii=False, **format_options
            )
        )

    conf(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    parts = collect_document_parts(spark, tmp_path, documents)
    assert [(n, row_pos, json.loads(part)) for n, row_pos, part in parts] == [
        (n, row_pos, part)
        for n, document in enumerate(map(json.loads, documents))
        for row_pos, part in enumerate([document.get("Columns", {}), *document["Rows"]])
    ]
    assert (1, 1, '{"a": 1.50}') in parts


def test_malformed_json_is_detected_at_any_position(spark, tmp_path):
    # Synthetic test data, intentionally malformed.
    suffixes = [
        "{}",
        "{} {} ]}",
        ",{} ]}",
        "{}, ]}",
        "{}, ,{} ]}",
        "{ ]}",
        "null ]}",
        "{} ]} ,{}",
    ]
    suffixes += [
        "{} ]",
        "{} ]}{",
        '{"a} ]}',
        "{}, 3, {} ]}",
        "{}, 3 ]}",
        "{a}, {} ]}",
        "{} x]}",
    ]
    documents = [
        sep.join(['{"Rows": [', *suffix.split()])
        for suffix in suffixes
        for sep in ("", "\n")
    ]
    documents += ["[]", '{"Rows": 3}', '[{"Rows": []}]', " ", "", "{"]
    headers = [
        part
        for part in collect_document_parts(spark, tmp_path, documents)
        if part[1] == 0
    ]
    assert headers == [(n, 0, None) for n in range(len(documents))]


# Synthetic test data, intentionally malformed.
@pytest.mark.parametrize(
    "text", ['{"Rows": [{}', "[]", '{"Rows": 3}', '{"Rows": [null]}', ""]
)
def test_malformed_document_raises_and_publishes_nothing(
    spark, tmp_path, settings, text
):
    with pytest.raises(Exception, match="portfolio 1 is unreadable"):
        publish_price_documents(
            spark, write_price_documents(tmp_path / "in", {1: text}), settings
        )
    assert read_stored_documents(settings, "published_price_documents") == {}


def test_invalid_date_raises_and_publishes_nothing(spark, tmp_path, settings):
    text = json.dumps(
        {
            "Rows": [
                {},
                make_history_entry("Mesa", "GP1", 1, 9) | {"PriceStartDate": "15.1.25"},
            ]
        }
    )
    with pytest.raises(Exception, match="Row 2 of .* portfolio 1 has a bad date"):
        publish_price_documents(
            spark, write_price_documents(tmp_path / "in", {1: text}), settings
        )
    assert read_stored_documents(settings, "published_price_documents") == {}
