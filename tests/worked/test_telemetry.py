import json
from datetime import date, timedelta
from math import nan

from tests.builders import (
    EARLIER,
    FETCHED_AT,
    JULY_START,
    LATER,
    make_eligible_record,
    samples,
)
from tests.compare import assert_rows_equal

MINUTE = "minute(bucket_start)"
METRIC_COLUMNS = ["avg_reading", "min_reading", "max_reading"]


def make_tag_lookup(lookup_id, web_ids_by_tag, fetched_at=FETCHED_AT, status=200):
    body = {
        tag: {"Content": {"Items": [{"WebId": web_id} for web_id in web_ids]}}
        for tag, web_ids in web_ids_by_tag.items()
    }
    return lookup_id, fetched_at, status, json.dumps(body)


def make_summary_item(summary_type, time, value):
    return {
        "Type": summary_type,
        "Value": {"Timestamp": f"2024-07-01T{time}", "Value": value},
    }


def make_summary_response(
    response_id, items, fetched_at=FETCHED_AT, status=207, **other_tags
):
    body = {"t": {"Status": 200, "Content": {"Items": items}}, **other_tags}
    return (
        response_id,
        JULY_START,
        JULY_START + timedelta(1),
        fetched_at,
        status,
        json.dumps(body),
    )


def make_tag_rows(*tags):
    return [(line_id, "list.csv", tag) for line_id, tag in enumerate(tags)]


# All responses are synthetic, and some are intentionally malformed.
FIRST_RESPONSE = make_summary_response(
    1,
    [
        {"Type": "Average", "Value": {"Timestamp": "2024-07-01T00:00:00Z"}},
        make_summary_item("Average", "02:00:00+02:00", "12.5"),
        make_summary_item("Minimum", "00:00:00", {"Error": "no data"}),
        make_summary_item("Average", "00:10:00Z", 1),
        make_summary_item("Average", "00:10:00", 2),
        make_summary_item("Count", "00:10:00Z", 3),
        make_summary_item("Maximum", "25:00:00Z", 4),
    ],
    failed={"Status": 404},
    empty={"Status": 200, "Content": {"Items": []}},
)
TABLES = {
    "turbine_tags": make_tag_rows("t", "u", "v"),
    "tag_lookups": [make_tag_lookup(1, {"t": ["W"], "u": ["X"]})],
    "summary_responses": [
        *[FIRST_RESPONSE] * 2,
        make_summary_response(
            0,
            [
                make_summary_item("Minimum", "00:00:00Z", 5),
                make_summary_item("Maximum", "00:00:00Z", 6),
            ],
            EARLIER,
        ),
        make_summary_response(2, [make_summary_item("Average", "00:00:00Z", 7)]),
        make_summary_response(
            3,
            [
                make_summary_item("Average", "00:20:00Z", 9),
                make_summary_item("Minimum", "00:20:00Z", 8),
            ],
        ),
        make_summary_response(4, [make_summary_item("Maximum", "00:20:00Z", 8)]),
        make_summary_response(
            5, [make_summary_item("Average", "00:30:00Z", 0)], status=500
        ),
        (6, JULY_START, JULY_START, FETCHED_AT, 200, '{"t": '),
    ],
    "sensor_samples": samples("t", (0, 10), (1800, 0)),
}
MERGED_METRICS = [(0, 12.5, None, 6), (20, 9, 8, 8)]


def test_tag_resolves_to_first_web_id_of_latest_successful_lookup(run_job):
    lookups = [
        make_tag_lookup(1, {"a": ["old"]}, EARLIER),
        make_tag_lookup(
            2, {"a": ["first", "second"], "b": [None, "second"], "unlisted": ["x"]}
        ),
        make_tag_lookup(3, {"a": ["tied"], "B": ["other case"]}),
        make_tag_lookup(4, {"a": []}, LATER),
        make_tag_lookup(5, {"a": ["refused"]}, LATER, status=500),
    ]
    tags = make_tag_rows("b", "a", "", None, "b")
    actual = run_job("tag_web_ids", turbine_tags=tags, tag_lookups=lookups)
    assert actual == [("a", 1, "first", 2), ("b", 0, None, None)]


def test_summary_requests_batch_nine_resolved_tags_per_day(run_job):
    lookups = [make_tag_lookup(1, {tag: [tag.upper()] for tag in "abcdefghij"})]
    requests = run_job(
        "summary_requests",
        turbine_tags=make_tag_rows(*"jxihgfedcba"),
        tag_lookups=lookups,
    )
    last_day = date(2024, 9, 30)
    period = ("2024_09", "2024-09-30T00:00:00", "2024-10-01T00:00:00")
    assert requests[182:] == [
        (last_day, 0, *period, list("jihgfedcb"), list("JIHGFEDCB")),
        (last_day, 1, *period, ["a"], ["A"]),
    ]


def test_tag_lookup_requests_use_batches_of_100(run_job):
    tags = [f"t{n}" for n in range(101)]
    tables = {
        "turbine_tags": make_tag_rows(*tags, "t0"),
        "tag_lookups": [make_tag_lookup(1, {"t7": ["W"]})],
    }
    actual = run_job("tag_lookup_requests", **tables)
    assert actual == [(0, 100, 99, tags[:100]), (1, 1, 1, ["t100"])]


def test_summary_items_preserve_position_and_flag_duplicates(run_job):
    columns = ["item_no", MINUTE, "summary_type", "figure", "repeated"]
    assert run_job(
        "summary_items", *columns, summary_responses=[FIRST_RESPONSE] * 2
    ) == [
        (2, 0, "Average", 12.5, False),
        (3, 0, "Minimum", None, False),
        (4, 10, "Average", 1, True),
        (5, 10, "Average", 2, True),
        (6, 10, "Count", 3, False),
    ]


def test_each_reject_has_exactly_one_reason(run_job):
    assert run_job("summary_rejects", **TABLES) == [
        (1, "empty", "no_items", 1),
        (1, "failed", "tag_error", 1),
        (1, "t", "bad_time", 1),
        (1, "t", "incomplete", 1),
        (1, "t", "no_figure", 1),
        (1, "t", "repeated", 2),
        (5, None, "http_error", 1),
        (6, None, "bad_json", 1),
    ]


def test_merge_keeps_latest_value_per_metric_even_if_null(run_job):
    assert (
        run_job("telemetry_monthly_landed", MINUTE, *METRIC_COLUMNS, **TABLES)
        == MERGED_METRICS
    )


def test_streaming_merge_matches_batch(run_job):
    assert (
        run_job("stream_landed_summaries", MINUTE, *METRIC_COLUMNS, **TABLES)
        == MERGED_METRICS
    )


def test_coverage_includes_months_without_data(run_job):
    assert run_job("extraction_coverage", **TABLES) == [
        ("2024_07", 3, 2, "66.7%", 2, 1, 1),
        ("2024_08", 3, 2, "66.7%", 0, 0, 0),
        ("2024_09", 3, 2, "66.7%", 0, 0, 0),
        ("all", 3, 2, "66.7%", 2, 1, 1),
    ]


def test_audit_compares_landed_and_recomputed_averages(run_job):
    assert run_job("summary_audit", **TABLES) == [("t", 2, 2, 1, 1, 1.75, 2.5)]


def test_rollup_weights_buckets_by_covered_seconds(run_job):
    readings = samples("t", (-300, 40), (0, 10), (600, 100), (660, None))
    columns = [
        "grain",
        "period_start < '2024-07-01'",
        "bucket_count",
        "covered_seconds",
        *METRIC_COLUMNS,
    ]
    expected = [
        (grain, *period)
        for grain in ("hour", "day", "month")
        for period in [
            (True, 1, 300.0, 40.0, 40.0, 40.0),
            (False, 2, 660.0, 200 / 11, 10.0, 100.0),
        ]
    ]
    assert_rows_equal(
        run_job("telemetry_rollup", *columns, sensor_samples=readings), expected
    )


def test_signals_are_aligned_without_gap_filling(run_job):
    readings = samples("P.T1.power", (0, 100), (1200, 0))
    for i, tag in enumerate(["P.T1.wind_dir", "P.T1.Power", "power"], 1):
        readings += samples(tag, (0, 350), (300, 10), (600, 0), first_id=10 * i)
    columns = ["turbine", MINUTE, "power", "wind_dir", "vibration", "signal_count"]
    assert run_job("turbine_wide", *columns, sensor_samples=readings) == [
        ("P.T1", 0, 100, 180, None, 2),
        ("P.T1", 10, 100, None, None, 1),
    ]


def test_outage_joins_only_fully_contained_buckets(run_job):
    start = int(JULY_START.timestamp()) * 1000
    intervals = [(0, 1_200_000), (1, None), (0, 599_999), (600_000, 600_000)]
    records = [
        make_eligible_record(
            n, str(n), changes={8: "P", 18: "T1", 21: start + a, 22: b and start + b}
        )
        for n, (a, b) in enumerate(intervals)
    ]
    readings = samples("P.T1.power", (0, 1), (600, 3), (1200, 9), (1500, 0))
    readings += samples("P.T10.power", (0, 1), (600, 1), first_id=10)
    columns = ["claim_id", "bucket_count", *METRIC_COLUMNS]
    actual = run_job(
        "outage_telemetry", *columns, outage_records=records, sensor_samples=readings
    )
    assert_rows_equal(actual, [("0", 2, 2.0, 1.0, 3.0), ("1", 2, 5.0, 3.0, 9.0)])


def test_quality_metrics_count_duplicate_samples_once(run_job):
    def make_sample(sample_id, event_offset, reading, received_offset):
        times = [
            JULY_START + timedelta(seconds=offset)
            for offset in (event_offset, received_offset)
        ]
        return sample_id, "t", times[0], reading, times[1]

    readings = [
        *[make_sample(1, 0, nan, 60)] * 2,
        make_sample(2, 0, 1, 200.5),
        make_sample(3, 50, None, 60),
    ]
    readings += [make_sample(4, 7250, 1, 7250), *samples("alone", (0, 1), first_id=9)]
    assert run_job("sample_quality", sensor_samples=readings) == [
        ("alone", 1, 1, 0, 0, 0, 0, None),
        ("t", 5, 4, 1, 2, 1, 200.5, 7200),
    ]


def test_stop_time_not_covered_by_an_outage_is_unreported(run_job):
    # The rotor is idle from 23:40 to 00:30; low wind from 00:10 to 00:20 splits this into two stops.
    readings = [
        *samples("GP1.T1.rotor_speed", (-1800, 1), (-1200, 0.5), (1800, 9), (2400, 9)),
        *samples(
            "GP1.T1.wind_speed",
            (-1800, 3),
            (600, 2.9),
            (1200, 8),
            (2400, 8),
            first_id=9,
        ),
    ]
    intervals = [
        (-2000, -1200),
        (-1300, -1000),
        (-1100, -899.5),
        (300, 300),
        (500, None),
        (None, 0),
    ]

    def make_outage(n, interval):
        start, end = (
            None if offset is None else (JULY_START.timestamp() + offset) * 1000
            for offset in interval
        )
        return make_eligible_record(
            n, "1", n, changes={8: "GP1", 18: "T1", 21: start, 22: end}
        )

    records = [make_outage(n, interval) for n, interval in enumerate(intervals)]
    times = [JULY_START + timedelta(minutes=minute) for minute in (-20, 10, 20, 30)]
    assert run_job(
        "turbine_stops", sensor_samples=readings, outage_records=records
    ) == [
        ("GP1.T1", times[0], times[1], 3, 1399.5),
        ("GP1.T1", times[2], times[3], 1, 0),
    ]
