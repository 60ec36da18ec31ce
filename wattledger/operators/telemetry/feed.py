"""Profile the raw feed: data quality, sensor percentiles, active tags and reporting sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.dates import BUCKET_MICROS, MICROS_PER_SECOND
from wattledger.functions.numbers import finite_or_null, floor_to
from wattledger.functions.sql import exprs
from wattledger.operators.ordered import PRECEDING_ROWS_FRAME
from wattledger.operators.telemetry.hours import (
    SAMPLE_HOUR,
    TAG_HOUR_KEY,
    merge_by_hour,
)
from wattledger.operators.telemetry.time_weighting import deduplicate_samples

# Limits a quantile's rank error to 0.1% of the group size.
PERCENTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def feed_quality(samples: DataFrame) -> DataFrame:
    """Compute data quality metrics per tag.

    Covers duplicates, corrections, invalid readings, out-of-order samples, maximum delay and the
    longest gap. A sample is out of order if one with a later timestamp was received before it.
    Out-of-order samples and gaps both come from one descending window per tag and hour, seeded with
    a sentinel row that summarizes all later hours.
    """
    hourly_samples = samples.selectExpr(
        "tag",
        SAMPLE_HOUR,
        "sample_id",
        "unix_micros(ts) AS at",
        "unix_micros(received_at) AS received",
        f"{finite_or_null('reading')} IS NULL AS is_bad",
        "1L AS deliveries",
    )
    hour_desc_window = "PARTITION BY tag ORDER BY hour DESC"
    sentinel_rows = (
        hourly_samples.groupBy(TAG_HOUR_KEY)
        .agg(*exprs("min(at) AS at", "min(received) AS received"))
        .selectExpr(
            *TAG_HOUR_KEY,
            f"lag(at) OVER ({hour_desc_window}) AS at",
            f"min(received) OVER ({hour_desc_window} {PRECEDING_ROWS_FRAME}) AS received",
        )
        .filter("at IS NOT NULL")
    )
    dedup_keys = ["sample_id", "at", "received", "is_bad"]
    time_desc_window = "PARTITION BY hour, tag ORDER BY at DESC"
    later_samples_window = (
        f"{time_desc_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        hourly_samples.unionByName(sentinel_rows, allowMissingColumns=True)
        .transform(merge_by_hour, dedup_keys, "sum(deliveries) AS deliveries")
        .selectExpr(
            "*",
            f"lag(at) OVER ({time_desc_window}, sample_id) - at AS silence",
            f"min(received) OVER ({later_samples_window}) < received AS out_of_order",
        )
        .filter("deliveries IS NOT NULL")
        .groupBy("tag")
        .agg(
            *exprs(
                "sum(deliveries) AS row_count",
                "count(*) AS sample_count",
                "count_if(silence = 0) AS superseded_count",
                "count_if(is_bad) AS bad_count",
                "count_if(out_of_order) AS out_of_order_count",
                f"max(received - at) / {MICROS_PER_SECOND}D AS max_delay_seconds",
                f"nullif(max(silence), 0) / {MICROS_PER_SECOND}D AS longest_silence_seconds",
            )
        )
    )


def compute_monthly_percentiles(samples: DataFrame) -> DataFrame:
    """Compute approximate p05, p50 and p95 of the deduplicated readings per tag and month."""
    return (
        deduplicate_samples(samples)
        .filter("reading IS NOT NULL")
        .groupBy("tag", *exprs("trunc(timestamp_micros(at), 'month') AS month_start"))
        .agg(
            *exprs(
                "count(*) AS reading_count",
                f"percentile_approx(reading, array(0.05, 0.5, 0.95), {PERCENTILE_ACCURACY}) AS p",
            )
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95")
    )


def estimate_active_tags(samples: DataFrame) -> DataFrame:
    """Estimate the number of active tags and populated buckets per day and month.

    Monthly estimates are computed by merging the daily HyperLogLog sketches.
    """
    bucket_expr = floor_to("unix_micros(ts)", BUCKET_MICROS)
    return (
        samples.filter(f"{finite_or_null('reading')} IS NOT NULL")
        .selectExpr(
            "date(ts) AS day",
            "xxhash64(tag) AS tag",
            f"xxhash64(tag, {bucket_expr}) AS slot",
        )
        .groupBy("day")
        .agg(
            *exprs(
                "count(*) AS row_count",
                f"hll_sketch_agg(tag, {SKETCH_BITS}) AS tags",
                f"hll_sketch_agg(slot, {SKETCH_BITS}) AS slots",
            )
        )
        .selectExpr(
            "*",
            "explode(map('day', day, 'month', trunc(day, 'month'))) AS (grain, period_start)",
        )
        .groupBy("grain", "period_start")
        .agg(
            *exprs(
                "sum(row_count) AS row_count",
                "hll_sketch_estimate(hll_union_agg(tags)) AS approx_tags",
                "hll_sketch_estimate(hll_union_agg(slots)) AS approx_slots",
            )
        )
    )


def build_session_spans(timestamps: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate distinct timestamps into spans too short to contain a session gap."""
    span_expr = floor_to("unix_micros(ts)", gap_seconds * MICROS_PER_SECOND)
    return (
        timestamps.groupBy("tag", *exprs(f"{span_expr} AS span"))
        .agg(
            *exprs(
                "min(ts) AS first_ts", "max(ts) AS last_ts", "count(*) AS instant_count"
            )
        )
        .drop("span")
    )


def merge_sessions(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each tag's spans or existing sessions that are at most `gap_seconds` apart.

    Spans may overlap, but must not double-count a timestamp. The number of spans per tag is bounded
    by the time range, regardless of the number of samples.
    """
    tag_window = "PARTITION BY tag ORDER BY first_ts"
    gap_expr = f"unix_micros(first_ts) - unix_micros(max(last_ts) OVER ({tag_window} {PRECEDING_ROWS_FRAME}))"
    return (
        spans.selectExpr(
            "*", f"{gap_expr} > {gap_seconds * MICROS_PER_SECOND}L AS starts_session"
        )
        .selectExpr("*", f"count_if(starts_session) OVER ({tag_window}) AS session_no")
        .groupBy("tag", "session_no")
        .agg(
            *exprs(
                "min(first_ts) AS first_ts",
                "max(last_ts) AS last_ts",
                "sum(instant_count) AS instant_count",
            )
        )
        .drop("session_no")
    )
