"""Tests that summaries do not forward-fill or interpolate across gaps longer than the maximum."""

from collections import defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise
from random import Random

import pytest

from tests.builders import JULY_START, make_df, write_landed_tables, samples
from tests.compare import (
    assert_rows_equal,
    collect_sorted_tuples,
    measure_spark_metrics,
)
from wattledger.operators.telemetry.neighbours import select_samples_for_months
from wattledger.operators.telemetry.time_weighting import STAT_COLUMNS, summarize
from wattledger.plans.telemetry import backfill_months
from wattledger.run import Run
from wattledger.settings import TelemetryRules
from wattledger.streaming.telemetry import SummaryStream

SECONDS_PER_DAY = 86_400
RESULT_COLUMNS = (
    f"unix_seconds(bucket_start) - {int(JULY_START.timestamp())}",
    *STAT_COLUMNS,
)


def make_irregular_points():
    """Return (second, reading) pairs near the start of July, with gaps on both sides of each tested limit."""
    rng = Random(3)
    offsets = accumulate(
        rng.choices([7, 120, 121, 600, 1500, 1501, 4000], k=80), initial=-40_000
    )
    return [(offset, rng.choice([None, *range(1, 9)])) for offset in offsets]


def brute_force_summary(points, max_gap, linear=False):
    buckets = defaultdict(list)
    for (start, reading), (end, next_reading) in pairwise(points):
        if reading is not None and end - start <= max_gap:
            slope = (
                (next_reading - reading) / (end - start)
                if linear and next_reading is not None
                else 0.0
            )
            for n in range(end - start):
                buckets[(start + n) // 600 * 600] += [
                    reading + slope * n,
                    reading + slope * (n + 1),
                ]
    return [
        (start, sum(values) / len(values), min(values), max(values), len(values) / 2)
        for start, values in buckets.items()
    ]


@pytest.mark.parametrize(
    ("max_gap", "linear"), [(120, False), (1500, False), (1500, True)]
)
def test_fills_only_gaps_up_to_max_gap(spark, max_gap, linear):
    samples_df = make_df(
        spark, "sensor_samples", samples("t", *make_irregular_points())
    )
    actual = collect_sorted_tuples(
        summarize(samples_df, linear=linear, max_gap=max_gap),
        *RESULT_COLUMNS,
        "covered_seconds",
    )
    assert_rows_equal(
        actual, brute_force_summary(make_irregular_points(), max_gap, linear)
    )


def test_month_filter_pads_by_max_gap_without_triggering_spark_jobs(spark):
    in_range = [-900, 0, 31 * SECONDS_PER_DAY + 900]
    out_of_range = [
        -400 * SECONDS_PER_DAY,
        -901,
        31 * SECONDS_PER_DAY + 901,
        400 * SECONDS_PER_DAY,
    ]
    samples_df = make_df(
        spark,
        "sensor_samples",
        samples("t", *((offset, offset) for offset in in_range + out_of_range)),
    )
    results = []
    metrics = measure_spark_metrics(
        spark,
        lambda: results.append(
            select_samples_for_months(samples_df, [(2024, 7)], max_gap=900)
        ),
    )
    assert metrics.jobs == 0
    assert collect_sorted_tuples(results[0], "reading") == list(zip(in_range))


def test_backfill_respects_max_gap_setting(spark, tmp_path, settings):
    data_dir = write_landed_tables(
        tmp_path, sensor_samples=samples("t", *make_irregular_points())
    )
    rules = TelemetryRules(months=[(2024, 7)], max_gap_seconds=1500)
    actual = collect_sorted_tuples(
        backfill_months(spark, data_dir, replace(settings, telemetry=rules)),
        *RESULT_COLUMNS,
    )
    expected = [
        row[:-1]
        for row in brute_force_summary(make_irregular_points(), 1500)
        if row[0] >= 0
    ]
    assert_rows_equal(actual, expected)


def test_late_arriving_sample_fills_gap_in_stored_summaries(spark, tmp_path, settings):
    settings = replace(settings, telemetry=TelemetryRules(max_gap_seconds=1500))
    summaries = SummaryStream(Run(spark, str(tmp_path), settings)).summaries
    points = [(-2000, 1), (-1000, 2), (1000, 4), (1100, 5), (9000, 6), (200, 3)]
    *initial_samples, late_sample = samples("t", *points)
    summaries.add(make_df(spark, "sensor_samples", initial_samples), "first")
    updated_df = summaries.read(make_df(spark, "sensor_samples", [late_sample]))
    for actual_df, input_points in [
        (summaries.read(), points[:-1]),
        (updated_df, sorted(points)),
    ]:
        assert_rows_equal(
            collect_sorted_tuples(actual_df, *RESULT_COLUMNS, "covered_seconds"),
            brute_force_summary(input_points, 1500),
        )


@pytest.mark.parametrize("seconds", [0, -1, 1.5])
def test_max_gap_must_be_positive_integer(seconds):
    with pytest.raises(ValueError, match="max_gap_seconds"):
        TelemetryRules(max_gap_seconds=seconds)
