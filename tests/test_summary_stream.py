"""Tests that the summary stream writes each day once on close and rewrites only affected parts."""

import os
from datetime import timedelta
from random import Random

import pytest

from tests.builders import JULY_START, make_df, write_landed_tables, samples
from tests.compare import (
    assert_rows_equal,
    count_rows_scanned,
    collect_sorted_tuples,
    measure_spark_metrics,
)
from wattledger.errors import InputError
from wattledger.folders import Location
from wattledger.operators.keyed import KeyFilter
from wattledger.operators.telemetry.time_weighting import summarize
from wattledger.run import Run
from wattledger.sinks.daily_summaries import DailySummaryStore
from wattledger.streaming.telemetry import SummaryStream

HOUR, DAY = 3600, 86_400


def test_days_are_written_on_close_and_updated_by_late_samples(
    spark, tmp_path, settings
):
    stream = SummaryStream(Run(spark, str(tmp_path), settings))
    ingested_rows = []
    buckets = stream.summaries.buckets

    def ingest_batch(*points):
        """Ingest the points as one batch and return the (day offset, part) pairs it wrote."""
        rows = samples("t", *points, first_id=len(ingested_rows))
        n_versions = len(buckets.versions())
        batch_dir = write_landed_tables(
            tmp_path / "inbox" / str(len(ingested_rows)), sensor_samples=rows
        )
        if ingested_rows:
            os.utime(f"{batch_dir}/sensor_samples.parquet", (DAY, DAY))
        ingested_rows.extend(rows)
        stream.start(str(tmp_path / "inbox")).awaitTermination()
        written_dfs = (
            buckets.read_label(version.split("-")[1])
            for version in buckets.versions()[n_versions:]
        )
        return sorted(
            {
                part
                for df in written_dfs
                for part in collect_sorted_tuples(df, "day(day) - 1", "part")
            }
        )

    assert ingest_batch((0, 1), (HOUR, 2), (2 * HOUR, 3), (DAY + 60, 4)) == []
    assert stream.result().count() == 145
    expected_parts = [
        (0, "first"),
        (0, "inner"),
        (0, "last"),
        (1, "first"),
        (1, "last"),
    ]
    assert (
        ingest_batch((3 * HOUR, 5), (DAY + HOUR, 6), (5 * DAY + 2 * HOUR, 7))
        == expected_parts
    )
    assert ingest_batch((9 * DAY, 8)) == [(1, "last"), (5, "last")]
    assert ingest_batch((3 * DAY, None)) == [(1, "last"), (3, "last"), (5, "last")]

    summary = collect_sorted_tuples(stream.result())
    assert {start.day - 1 for _, start, *_ in summary} == {0, 1, 2, 5, 6, 7, 8}
    assert_rows_equal(
        summary,
        collect_sorted_tuples(
            summarize(make_df(spark, "sensor_samples", ingested_rows))
        ),
    )


def test_only_samples_from_open_days_are_buffered(spark, tmp_path, settings):
    rows = samples("t", (0, 1), (HOUR, 2), (DAY + 2 * HOUR, 3), (DAY + 3 * HOUR, 4))
    batch_df = make_df(spark, "sensor_samples", rows)
    stream = SummaryStream(Run(spark, str(tmp_path), settings))
    for _ in range(2):
        stream.apply(batch_df, "replayed")
    assert collect_sorted_tuples(stream.waiting.read(), "reading") == [(3,), (4,)]
    assert collect_sorted_tuples(stream.summaries.samples.read(), "reading") == [
        (1,),
        (2,),
    ]
    assert_rows_equal(
        collect_sorted_tuples(stream.result()),
        collect_sorted_tuples(summarize(batch_df)),
    )


@pytest.mark.parametrize(
    ("step", "passes"), [(10, 2), (100, 4)], ids=["open", "closing"]
)
def test_watermark_and_days_are_computed_in_one_pass(
    spark, tmp_path, settings, step, passes
):
    rows = samples("t", *((i * step, 1) for i in range(2000)))
    run = Run(
        spark, write_landed_tables(tmp_path / "in", sensor_samples=rows), settings
    )
    stream = SummaryStream(run)
    batch_df = run.landed.table("sensor_samples")
    metrics = measure_spark_metrics(spark, lambda: stream.apply(batch_df, "only"))
    assert metrics.rows_read // len(rows) == passes


def test_handles_empty_batches_duplicates_and_nulls(spark, tmp_path, settings):
    def make_ts(seconds):
        return JULY_START + timedelta(seconds=seconds)

    initial_rows = [
        *samples("t", (0, 1), (HOUR, None)),
        *samples(None, (0, 2), (900, 3), first_id=3),
    ]
    # This sensor's clock runs ahead, so event time and arrival time fall on different days.
    clock_skew_rows = [
        (5, "ahead", make_ts(DAY + 60), 4, make_ts(60)),
        (6, "ahead", make_ts(DAY + 700), 5, make_ts(700)),
    ]
    null_ts_rows = [(7, "undated", None, 6, None), (8, "t", make_ts(2 * HOUR), 7, None)]
    day_closing_rows = samples("other", (3 * DAY, 8), (3 * DAY + 60, 9), first_id=9)
    batches = [
        [],
        initial_rows * 2 + clock_skew_rows,
        [],
        null_ts_rows,
        day_closing_rows * 2,
    ]
    stream = SummaryStream(Run(spark, str(tmp_path), settings))
    for batch_id, rows in enumerate(batches):
        stream.apply(make_df(spark, "sensor_samples", rows), f"batch_{batch_id}")
    expected_df = summarize(make_df(spark, "sensor_samples", sum(batches, [])))
    assert_rows_equal(
        collect_sorted_tuples(stream.result()), collect_sorted_tuples(expected_df)
    )
    assert stream.result().filter("tag IS NULL").count() == 2


def test_rejects_legacy_state_store_checkpoint(spark, tmp_path, settings):
    run = Run(spark, str(tmp_path), settings)
    (run.output / "summary_stream/checkpoint/state/0/_metadata/metadata").write_text("")
    with pytest.raises(InputError, match="older layout"):
        SummaryStream(run)


def test_summaries_are_independent_of_sample_arrival_order(spark, tmp_path):
    rng, rows = Random(3), []
    for tag in range(60):
        offsets = (
            rng.randrange(6) * DAY + rng.choice([0, 90, 700, 5000, -1])
            for _ in range(12)
        )
        points = ((offset, rng.choice([None, *range(9)])) for offset in offsets)
        rows += samples(f"t{tag}", *points, first_id=len(rows))
    store = DailySummaryStore(Location(spark, str(tmp_path)))
    *batch_dfs, pending_df = (
        make_df(spark, "sensor_samples", rows[start::4]) for start in range(4)
    )
    for batch_id, batch_df in enumerate(batch_dfs):
        store.add(batch_df, f"batch_{batch_id}")
    expected_df = summarize(make_df(spark, "sensor_samples", rows))
    assert_rows_equal(
        collect_sorted_tuples(store.read(pending_df)),
        collect_sorted_tuples(expected_df),
    )


def test_batch_scans_only_parquet_pages_containing_its_tag(
    spark, tmp_path, monkeypatch, conf
):
    history_df = spark.range(100_000).selectExpr(
        "id AS sample_id",
        "'t' || (id DIV 10) AS tag",
        "timestamp_seconds(id % 10) AS ts",
        "1D AS reading",
    )
    store = DailySummaryStore(Location(spark, str(tmp_path)))
    store.add(history_df, "history")

    original_among, state_reads = KeyFilter.among, []

    def spy_among(key_filter, df):
        state_reads.append(original_among(key_filter, df))
        return state_reads[-1]

    monkeypatch.setattr(KeyFilter, "among", spy_among)
    late_df = history_df.filter("tag = 't7'")
    store.add(
        late_df.selectExpr("* EXCEPT (ts)", "ts + INTERVAL 1 DAY AS ts"), "on_time"
    )
    assert len(state_reads) == 1
    store.add(late_df, "late")
    conf({"spark.sql.adaptive.enabled": "false"})
    assert [0 < count_rows_scanned(df.select("*")) <= 8000 for df in state_reads] == [
        True
    ] * 4
