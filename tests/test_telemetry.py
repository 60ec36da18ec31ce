from dataclasses import replace
from datetime import timedelta
from functools import partial
from math import isfinite, nan

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    JULY_START,
    Stopped,
    make_arrow_table,
    make_df,
    write_landed_tables,
    read_landed_rows,
    next_day_settings,
    samples,
    stop_at,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    rows_of,
    collect_sorted_tuples,
    measure_spark_metrics,
)
from wattledger import plain_sql
from wattledger.operators.telemetry import feed, landed, time_weighting
from wattledger.operators.telemetry.neighbours import select_samples_for_months
from wattledger.plans import sensors, telemetry
from wattledger.run import Run
from wattledger.settings import TelemetryRules
from wattledger.sources.landing import SCHEMAS

SECONDS_PER_DAY = 86_400
OPERATORS = {
    "time_weighted_linear": partial(time_weighting.summarize, linear=True),
    "sample_quality": feed.feed_quality,
}


def summaries(spark, *points, **kwargs):
    """Summarize one tag's samples as (minute, average, minimum, maximum, covered seconds) tuples."""
    raw_df = make_df(spark, "sensor_samples", samples("t", *points))
    summary_df = time_weighting.summarize(raw_df, **kwargs)
    return collect_sorted_tuples(
        summary_df,
        "minute(bucket_start)",
        *time_weighting.STAT_COLUMNS,
        "covered_seconds",
    )


def test_readings_are_weighted_by_duration(spark):
    actual = summaries(spark, (0, 10), (120, 20), (900, 40), (1200, 0))
    assert_rows_equal(actual, [(0, 18.0, 10, 20, 600), (10, 30.0, 20, 40, 600)])


def test_correction_replaces_sample_and_invalid_reading_starts_gap(spark):
    actual = summaries(spark, (0, 99), (300, nan), (1500, 7), (1560, 50), (0, 1))
    assert actual == [(0, 1, 1, 1, 300), (20, 7, 7, 7, 60)]


def test_linear_interpolation_takes_min_and_max_at_bucket_boundaries(spark):
    actual = summaries(spark, (300, 0), (1500, 120), (1620, None), linear=True)
    expected = [
        (0, 15.0, 0, 30, 300),
        (10, 60.0, 30, 90, 600),
        (20, 765 / 7, 90, 120, 420),
    ]
    assert_rows_equal(actual, expected)


def test_extreme_readings_do_not_overflow(spark):
    actual = summaries(spark, (0, 1.7e308), (300, -1.7e308), (600, 0))
    assert actual == [(0, 0, -1.7e308, 1.7e308, 600)]


@pytest.mark.parametrize("job", OPERATORS)
def test_splitting_skewed_partitions_preserves_results(spark, awkward_dir, conf, job):
    conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        }
    )
    raw_df = Run(spark, awkward_dir).landed.table("sensor_samples").repartition(3)
    assert_matches_sql(
        OPERATORS[job](raw_df), plain_sql.build_statement(job), awkward_dir
    )


def test_multi_year_gap_fill_is_distributed_across_tasks(spark):
    raw_df = make_df(
        spark,
        "sensor_samples",
        samples("t", (-1000 * SECONDS_PER_DAY - 300, 5), (300, 7)),
    )
    summary_df = time_weighting.summarize(raw_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    task_totals = collect_sorted_tuples(
        summary_df.groupBy("task").sum("covered_seconds")
    )
    assert sum(seconds for _, seconds in task_totals) == 1000 * SECONDS_PER_DAY + 600
    assert max(seconds for _, seconds in task_totals) < 200 * SECONDS_PER_DAY


def test_month_filter_uses_neighbouring_samples_at_any_distance(spark, awkward_dir):
    raw_df = Run(spark, awkward_dir).landed.table("sensor_samples")
    actual_df = time_weighting.summarize(
        raw_df, linear=True, months=[(2024, 6), (2024, 8)]
    )
    expected_df = time_weighting.summarize(raw_df, linear=True).filter(
        "month(bucket_start) IN (6, 8)"
    )
    assert_rows_equal(
        collect_sorted_tuples(actual_df), collect_sorted_tuples(expected_df)
    )


@pytest.mark.parametrize("is_listed", [False, True])
def test_month_filter_prunes_old_history_but_finds_distant_neighbours(
    spark, tmp_path, is_listed
):
    def measure_rows_read(days_before):
        hours = range(-24 * days_before, 24 * 33)
        rows = [
            *samples("steady", *((hour * 3600, 1) for hour in hours)),
            *samples("new", (9 * SECONDS_PER_DAY, 2), (10 * SECONDS_PER_DAY, 2)),
            *samples("silent", (-3000 * SECONDS_PER_DAY, 3), (35 * SECONDS_PER_DAY, 3)),
            *samples("retired", (-20 * SECONDS_PER_DAY, 4)),
        ]
        sorted_table = make_arrow_table(
            SCHEMAS["sensor_samples"], sorted(rows, key=lambda row: row[2])
        )
        pq.write_table(
            sorted_table, tmp_path / f"{days_before}.parquet", row_group_size=24
        )
        raw_df = spark.read.parquet(str(tmp_path / f"{days_before}.parquet"))
        tags_df = (
            make_df(spark, "tag string", [*{row[1:2] for row in rows}])
            if is_listed
            else None
        )
        selected_rows = []
        metrics = measure_spark_metrics(
            spark,
            lambda: selected_rows.extend(
                rows_of(select_samples_for_months(raw_df, [(2024, 7)], tags_df))
            ),
        )
        day_tag_pairs = sorted(
            ((row["ts"] - JULY_START).days, row["tag"]) for row in selected_rows
        )
        outside_month = [(day, tag) for day, tag in day_tag_pairs if not 0 <= day < 31]
        assert outside_month == [
            (-3000, "silent"),
            (-1, "steady"),
            (31, "steady"),
            (35, "silent"),
        ]
        return metrics.rows_read

    assert measure_rows_read(days_before=600) <= 1.02 * measure_rows_read(
        days_before=60
    )


def test_skips_neighbour_search_when_data_ends_near_requested_months(spark):
    raw_df = make_df(
        spark,
        "sensor_samples",
        samples(
            "t",
            (-2 * SECONDS_PER_DAY, 1),
            (-SECONDS_PER_DAY, 2),
            (33 * SECONDS_PER_DAY, 3),
        ),
    )
    raw_df, july = raw_df.coalesce(1), [(2024, 7)]
    assert (
        measure_spark_metrics(
            spark, lambda: select_samples_for_months(raw_df, july)
        ).jobs
        <= 1
    )
    summary_df = time_weighting.summarize(raw_df, months=july)
    assert collect_sorted_tuples(
        summary_df, "count(*)", "min(min_reading)", "max(max_reading)"
    ) == [(4464, 2, 2)]


def test_backfill_overwrites_only_requested_months_with_rows(spark, tmp_path, settings):
    def make_sample_pair(day, reading, first_id):
        return samples(
            "t",
            (day * SECONDS_PER_DAY, reading),
            (day * SECONDS_PER_DAY + 60, None),
            first_id=first_id,
        )

    def run_backfill(rows, run_settings, *months):
        backfill_settings = replace(
            run_settings,
            telemetry=TelemetryRules(months=[(2024, month) for month in months]),
        )
        data_dir = write_landed_tables(tmp_path / f"{len(rows)}", sensor_samples=rows)
        result_df = telemetry.backfill_months(spark, data_dir, backfill_settings)
        return collect_sorted_tuples(
            result_df, "data_month", "day(bucket_start)", "avg_reading", "reloaded"
        )

    initial_rows = (
        make_sample_pair(1, 1, 10)
        + make_sample_pair(35, 2, 20)
        + make_sample_pair(36, 3, 30)
        + make_sample_pair(70, 4, 40)
    )
    run_backfill(initial_rows, settings, 7, 8, 9)
    updated_rows = (
        initial_rows
        + make_sample_pair(1, 9, 50)
        + make_sample_pair(35, None, 60)
        + make_sample_pair(36, 8, 70)
        + make_sample_pair(70, None, 80)
    )
    with stop_at("telemetry_all_tags"), pytest.raises(Stopped):
        run_backfill(updated_rows, next_day_settings(settings), 8, 9)

    for run_settings in (
        next_day_settings(settings),
        next_day_settings(next_day_settings(settings)),
    ):
        assert run_backfill(updated_rows, run_settings, 8, 9) == [
            (7, 2, 1, False),
            (8, 6, 8, True),
            (9, 9, 4, False),
        ]


def test_gaps_do_not_span_unrequested_months(spark):
    tags_df = make_df(
        spark, "tag string, web_id string", [("t", "W1"), ("unresolved", None)]
    )
    summary_rows = [
        ("t", JULY_START + timedelta(minutes=minutes), 1.0) for minutes in (0, 15, 30)
    ]
    summary_df = make_df(
        spark, "tag string, bucket_start timestamp, avg_reading double", summary_rows
    )
    gaps_df = landed.find_missing_ranges(summary_df, tags_df, [(2024, 7), (2024, 9)])
    assert collect_sorted_tuples(gaps_df, "gap_start", "missing_buckets") == [
        (JULY_START + timedelta(minutes=10), 2),
        (JULY_START + timedelta(minutes=40), 31 * 144 - 4),
        (JULY_START + timedelta(days=62), 30 * 144),
    ]


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_percentiles_are_observed_readings_within_one_percent_rank_error(
    spark, data, request
):
    data_dir = request.getfixturevalue(data)
    sorted_samples = sorted(
        read_landed_rows(data_dir, "sensor_samples"), key=lambda row: row["sample_id"]
    )
    readings_by_tag_month = {}
    for (tag, ts), reading in {
        (row["tag"], row["ts"]): row["reading"] for row in sorted_samples
    }.items():
        if reading is not None and isfinite(reading):
            readings_by_tag_month.setdefault(
                (tag, ts.date().replace(day=1)), []
            ).append(reading)

    rows = rows_of(sensors.reading_percentiles(spark, data_dir))
    assert sorted((row["tag"], row["month_start"]) for row in rows) == sorted(
        readings_by_tag_month
    )
    for row in rows:
        readings = readings_by_tag_month[row["tag"], row["month_start"]]
        assert row["reading_count"] == len(readings)
        for quantile, estimate in {
            0.05: row["p05"],
            0.5: row["p50"],
            0.95: row["p95"],
        }.items():
            assert estimate in readings
            assert sum(value < estimate for value in readings) <= (
                quantile + 0.01
            ) * len(readings)
            assert sum(value <= estimate for value in readings) >= (
                quantile - 0.01
            ) * len(readings)


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_approximate_active_counts_are_within_five_percent(spark, data, request):
    data_dir = request.getfixturevalue(data)
    slots_by_period = {}
    for row in read_landed_rows(data_dir, "sensor_samples"):
        if row["reading"] is not None and isfinite(row["reading"]):
            day = row["ts"].date()
            for period in [("day", day), ("month", day.replace(day=1))]:
                slots_by_period.setdefault(period, []).append(
                    (row["tag"], row["ts"].timestamp() // 600)
                )

    rows = rows_of(sensors.active_tag_counts(spark, data_dir))
    assert sorted((row["grain"], row["period_start"]) for row in rows) == sorted(
        slots_by_period
    )
    for row in rows:
        slots = slots_by_period[row["grain"], row["period_start"]]
        assert row["row_count"] == len(slots)
        assert row["approx_slots"] == pytest.approx(len(set(slots)), rel=0.05, abs=2)
        assert row["approx_tags"] == pytest.approx(len(dict(slots)), rel=0.05, abs=2)
