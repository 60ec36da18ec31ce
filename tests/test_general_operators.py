"""Check that the custom operators match the window functions and range joins they replace."""

from datetime import date
from random import Random

import pytest

from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from wattledger.operators import intervals, keyed, ordered
from wattledger.operators.hierarchy import resolve_paths

NODES_SCHEMA = "sheet int, row_id bigint, parent_id bigint"


@pytest.fixture
def rows(spark, conf):
    """Return a DataFrame with one skewed key and groups that span several partitions and blocks."""
    conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(2)
    values = [
        (rng.choice("hhhhabc"), step, rng.choice([rng.random(), None]))
        for step in rng.sample(range(-500, 500), 400)
    ]
    return make_df(spark, "key string, step int, value double", values)


def test_number_rows_matches_row_number_window(rows):
    numbered_df = ordered.number_rows(rows, ["key"], ["string(step)"], "n")
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY string(step)) - 1"
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
        rows, "*", window_expr
    )


def test_assign_batches_without_partition_keys(rows):
    batch_sizes = (
        ordered.assign_batches(rows, [], ["step"], 150).groupBy("batch_no").count()
    )
    assert collect_sorted_tuples(batch_sizes) == [(0, 150), (1, 150), (2, 100)]


def test_adjacent_rows_match_lag_and_lead_across_blocks(rows):
    adjacent_df = ordered.with_adjacent_rows(
        rows, ["key"], ["step"], "floor(step / 20)"
    )
    over_clause = "OVER (PARTITION BY key ORDER BY step)"
    assert collect_sorted_tuples(
        adjacent_df, "step", "position", "previous.step", "next.value"
    ) == collect_sorted_tuples(
        rows,
        "step",
        f"row_number() {over_clause}",
        f"lag(step) {over_clause}",
        f"lead(value) {over_clause}",
    )


def test_running_max_across_blocks(rows):
    running_max_df = ordered.with_running_max(
        rows, ["key"], "step", "floor(step / 20)", "value", "high"
    )
    window_expr = "max(value) OVER (PARTITION BY key ORDER BY step)"
    assert collect_sorted_tuples(running_max_df) == collect_sorted_tuples(
        rows, "*", window_expr
    )


def test_join_is_null_safe(spark):
    left = make_df(spark, "key string", [("a",), ("",), (None,)])
    right = make_df(spark, "key string, value int", [(None, 1), ("a", 2)])
    assert collect_sorted_tuples(keyed.match(left, right, ["key"], "left")) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]


@pytest.mark.parametrize("limit", [0, keyed.MAX_BROADCAST_KEY_BYTES])
def test_filter_by_keys_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEY_BYTES", limit)
    pairs = [(tag, date(2024, 7, day)) for tag in ("a", None) for day in (1, 2, 3)]
    source_df = make_df(spark, "tag string, day date", pairs)
    keys_df = make_df(spark, "tag string, day date", [pairs[0], pairs[0], pairs[4]])
    filtered_df = keyed.filter_by_keys(source_df, keys_df, ["tag", "day"], day="day")
    assert collect_sorted_tuples(filtered_df) == [pairs[4], pairs[0]]


def test_blocks_cover_interval_exactly_with_bounded_count(spark):
    rng = Random(3)
    starts = [rng.randrange(-9000, 9000) for _ in range(60)] + [0, 16, 4096]
    spans = {
        (start, start + rng.choice([-5, 0, 1, 15, 16, 300, 12_000])) for start in starts
    }
    spans_df = make_df(spark, "a bigint, b bigint", list(spans))
    blocks = intervals.explode_intervals_to_blocks(spans_df, "a", "b").collect()
    for span in spans:
        span_blocks = [
            (row.block_start, row.block_size)
            for row in blocks
            if (row.a, row.b) == span
        ]
        covered = sorted(
            n for start, size in span_blocks for n in range(start, start + size)
        )
        assert covered == list(range(*span))
        assert len(span_blocks) < 100


def test_resolve_paths_handles_deep_hierarchies_within_scope(spark):
    chain = [(1, n, n - 1 if n else None) for n in range(70)]
    orphaned = [(2, 5, 4), (2, 6, 5)]
    paths = resolve_paths(make_df(spark, NODES_SCHEMA, chain + orphaned), "sheet")
    assert collect_sorted_tuples(
        paths, "sheet", "row_id", "row_path", "root.parent_id"
    ) == [
        *((1, n, list(range(n + 1)), None) for n in range(70)),
        (2, 5, [5], 4),
        (2, 6, [5, 6], 4),
    ]


def test_resolve_paths_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_paths(make_df(spark, NODES_SCHEMA, [(1, 1, 2), (1, 2, 1)]), "sheet")
