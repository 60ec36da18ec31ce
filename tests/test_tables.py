from pathlib import Path

import pytest

from tests.awkward import EDGE_CASE_STRINGS
from tests.builders import Stopped, make_df, stop_at
from tests.compare import collect_sorted_tuples
from wattledger.errors import MissingTableError
from wattledger.folders import Location
from wattledger.sinks.tables import (
    CSV,
    AppendTable,
    BucketedTable,
    GroupedTable,
    UpsertTable,
    LogTable,
    MonthlyTable,
    SnapshotTable,
)

KEY_VALUE_SCHEMA = "key int, value string"
MONTHLY_SCHEMA = "value string, data_year int, data_month int"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "odd [name] {x}"))


def test_snapshot_overwrite_is_idempotent_per_label(spark, folder):
    table = SnapshotTable(folder)
    assert table.write(make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]), "first")
    assert table.write(
        table.read().selectExpr("key + 1 AS key", "'new' AS value"), "second"
    )
    assert not table.write(make_df(spark, KEY_VALUE_SCHEMA, [(9, "again")]), "second")

    assert collect_sorted_tuples(table.read()) == [(2, "new")]
    assert [Path(path).name for path in table.superseded()] == [
        "version=000000001-first"
    ]


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, folder):
    table = SnapshotTable(folder)
    table.write(spark.range(2), "first")
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "IF(id = 7, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, "second")
    assert table.read().count() == 2

    assert table.write(spark.range(8), "second")
    assert table.read().count() == 8


def test_read_missing_and_empty_tables(spark, folder):
    table = SnapshotTable(folder)
    with pytest.raises(MissingTableError):
        table.read()
    with pytest.raises(MissingTableError):
        table.read_label("first", KEY_VALUE_SCHEMA)
    assert table.read(KEY_VALUE_SCHEMA).collect() == []

    table.write(make_df(spark, KEY_VALUE_SCHEMA, []), "first")
    assert table.read().dtypes == [("key", "int"), ("value", "string")]


def test_append_preserves_existing_rows(spark, folder):
    table = AppendTable(folder)
    table.write(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), "first")
    table.write(
        table.unstored(make_df(spark, KEY_VALUE_SCHEMA, [(1, "x"), (2, "b")]), "key"),
        "second",
    )
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_monthly_write_overwrites_only_partitions_with_new_rows(spark, folder):
    table = MonthlyTable(folder)
    table.write(
        make_df(
            spark, MONTHLY_SCHEMA, [("a", 2024, 7), ("b", 2024, 8), ("c", 2024, 8)]
        ),
        "first",
    )
    table.write(
        make_df(spark, MONTHLY_SCHEMA, [("d", 2024, 8), ("e", 2025, 7)]), "second"
    )
    table.write(make_df(spark, MONTHLY_SCHEMA, []), "third")

    assert collect_sorted_tuples(
        table.read_marking("second", "is_new", MONTHLY_SCHEMA)
    ) == [
        ("a", 2024, 7, False),
        ("d", 2024, 8, True),
        ("e", 2025, 7, True),
    ]


def test_upsert_replaces_all_rows_for_matching_keys(spark, folder):
    table = UpsertTable(folder, ["key"])
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c")]), "first"
    )
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "d"), (3, "e"), (3, "f")]), "second"
    )
    assert collect_sorted_tuples(table.read()) == [
        (1, "d"),
        (2, "c"),
        (3, "e"),
        (3, "f"),
    ]


def test_preferred_row_is_retained_after_upserts_and_compaction(spark, folder):
    table = UpsertTable(folder, ["key"], prefer=["value DESC"])
    table.MAX_MERGED_VERSIONS = 2
    for batch_id, value in enumerate("bzzacdefg"):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [(1, value), (batch_id + 2, value)]),
            f"batch_{batch_id}",
        )
        if value == "c":
            assert collect_sorted_tuples(table.read()) == list(enumerate("zbzzac", 1))

    assert collect_sorted_tuples(table.read()) == list(enumerate("zbzzacdefg", 1))
    assert len(table.versions()) - len(table.superseded()) == 1


def test_compacts_only_partitions_over_version_limit(spark, folder):
    table = LogTable(folder, ["value"], partition_by=["key"])
    table.MAX_MERGED_VERSIONS = 2
    for batch_id, value in enumerate("abc", 1):
        table.append(
            make_df(spark, KEY_VALUE_SCHEMA, [(0, value), (batch_id, value)]),
            f"batch_{batch_id}",
        )

    compacted_rows = [(0, "a"), (0, "b"), (0, "c")]
    assert (
        collect_sorted_tuples(table.read_label("fold1_3"), "key", "value")
        == compacted_rows
    )
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        *compacted_rows,
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_compacted_versions_are_recompacted_only_over_version_limit(spark, folder):
    table = LogTable(folder, ["id"])
    table.MAX_MERGED_VERSIONS = 2
    for batch_id in range(13):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch_{batch_id}")

    compaction_labels = [
        name.partition("-")[2] for name in table.versions() if "fold" in name
    ]
    assert [table.read_label(label).count() for label in compaction_labels] == [
        3,
        3,
        3,
        9,
        3,
    ]
    assert len(table.versions()) - len(table.superseded()) == 3
    assert collect_sorted_tuples(table.read()) == [
        (batch_id,) for batch_id in range(13)
    ]


@pytest.mark.parametrize("kind", [UpsertTable, GroupedTable])
def test_last_write_wins_across_compaction_levels_and_interruption(
    spark, tmp_path, kind
):
    table = kind(Location(spark, str(tmp_path / "pairs")), ["key"])
    latest_by_key = {}
    table.MAX_MERGED_VERSIONS = 1
    for batch_id, (key, value) in enumerate(zip([1, 2, 3, 1, 2, 4, 2], "abcdefg")):
        batch_df = make_df(spark, KEY_VALUE_SCHEMA, [(key, value)])
        label = f"batch_{batch_id}"
        if batch_id == 3:
            with stop_at("pairs", after=True, label="fold1_5"), pytest.raises(Stopped):
                table.append(batch_df, label)
        table.append(batch_df, label)
        latest_by_key[key] = value
        assert collect_sorted_tuples(table.read(KEY_VALUE_SCHEMA)) == sorted(
            latest_by_key.items()
        )


def test_append_after_full_compaction(spark, folder):
    table = LogTable(folder, ["id"])
    table.MAX_MERGED_VERSIONS = 1
    table.write(spark.range(1), "batch_0")
    table.write(spark.range(1), "compacted_1")
    table.write(spark.range(1, 2), "batch_1")
    table.write(spark.range(2), "compacted_3")
    for batch_id in (2, 3):
        table.append(spark.range(batch_id, batch_id + 1), f"batch_{batch_id}")
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,), (3,)]


def test_compacted_buckets_have_no_duplicates_and_avoid_shuffle(
    spark, tmp_path, capsys
):
    table = BucketedTable(Location(spark, str(tmp_path)), "id bigint", "id", ["id"])
    table.MAX_MERGED_VERSIONS = 2
    table.create(4)
    for batch_id in range(4):
        table.append(
            spark.range(50 * batch_id, 50 * batch_id + 50), f"batch_{batch_id}"
        )
        assert table.bucketed().count() == 50 * batch_id + 50

    assert len(list(tmp_path.glob("version=*-fold1_3/*.parquet"))) == 4
    # Corrupt the superseded files so that any attempt to reread them fails.
    for superseded_path in table.superseded():
        for file in Path(superseded_path).glob("*.parquet"):
            file.write_bytes(b"spoiled")
    counts_df = table.bucketed().groupBy("id").count()
    assert collect_sorted_tuples(counts_df) == [(row_id, 1) for row_id in range(200)]
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_grouped_table_replaces_groups_without_window_function(spark, folder, capsys):
    table = GroupedTable(folder, ["key"])
    table.append(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c")]), "first"
    )
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, "d"), (1, "e")]), "second")
    assert collect_sorted_tuples(table.read()) == [(1, "d"), (1, "e"), (2, "c")]
    table.read().explain()
    assert "Window" not in capsys.readouterr().out


def test_csv_round_trip_preserves_strings_but_reads_empty_as_null(spark, folder):
    rows = list(
        enumerate([*EDGE_CASE_STRINGS, "\r", "\n", '"', "nul\0byte", "x" * 100_000])
    )
    table = SnapshotTable(folder, CSV)
    table.write(make_df(spark, KEY_VALUE_SCHEMA, rows), "first")
    assert collect_sorted_tuples(table.read(KEY_VALUE_SCHEMA)) == [
        (key, value or None) for key, value in rows
    ]


def test_row_count_scans_only_new_versions(spark, tmp_path):
    table = AppendTable(Location(spark, str(tmp_path)))
    assert table.row_count() == 0
    table.write(spark.range(3), "first")
    table.write(spark.range(4), "second")
    assert table.row_count() == table.read().count() == 7

    # Corrupt the files already counted so that any attempt to reread them fails.
    for counted_file in tmp_path.glob("version=*/*.parquet"):
        counted_file.write_bytes(b"spoiled")
    table.write(spark.range(5), "third")
    assert [table.row_count(), table.row_count()] == [12, 12]
