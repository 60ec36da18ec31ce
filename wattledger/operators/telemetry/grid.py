"""Aggregate the 10-minute summaries by longer periods, by turbine and by outage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.dates import BUCKET_MICROS, HOUR_MICROS
from wattledger.functions.numbers import ceil_to, floor_to
from wattledger.functions.sql import array, exprs, is_in
from wattledger.operators.claims.outages import CLAIM_KEY
from wattledger.operators.intervals import (
    BLOCK_KEY,
    explode_intervals_to_blocks,
    explode_points_to_blocks,
)
from wattledger.operators.keyed import match
from wattledger.operators.telemetry.time_weighting import summarize
from wattledger.session import checkpoint_with_metrics, ensure_min_shuffle_partitions

SIGNALS = (
    "wind_speed",
    "power",
    "pitch_a",
    "pitch_b",
    "pitch_c",
    "wind_dir",
    "rotor_speed",
    "vibration",
    "nacelle_dir",
)

# Tags have the form `<plant code>.<unit>.<signal>`; the turbine is everything before the last dot.
_HAS_SIGNAL = "contains(tag, '.')"
_SIGNAL = "substring_index(tag, '.', -1)"
_TURBINE = f"left(tag, length(tag) - length({_SIGNAL}) - 1)"

# These preserve the time weighting, so they apply to both summaries and earlier rollups.
_ROLLUP_AGGREGATES = (
    "sum(bucket_count) AS bucket_count",
    "sum(covered_seconds) AS covered_seconds",
    "sum(avg_reading * covered_seconds) / sum(covered_seconds) AS avg_reading",
    "min(min_reading) AS min_reading",
    "max(max_reading) AS max_reading",
)

# Aggregating buckets into blocks uses about 500 bytes of task memory per bucket.
_BUCKETS_PER_TASK = 250_000


def roll_up(summary: DataFrame) -> DataFrame:
    """Roll up the summaries per tag to UTC hour, day and month grains."""
    hour_expr = (
        f"timestamp_micros({floor_to('unix_micros(bucket_start)', HOUR_MICROS)})"
    )
    periods_expr = array(
        f"struct('{grain}' AS grain, date_trunc('{grain}', hour_start) AS period_start)"
        for grain in ("hour", "day", "month")
    )
    return (
        summary.selectExpr("*", f"{hour_expr} AS hour_start", "1L AS bucket_count")
        .groupBy("tag", "hour_start")
        .agg(*exprs(*_ROLLUP_AGGREGATES))
        .selectExpr("*", f"inline({periods_expr})")
        .groupBy("tag", "grain", "period_start")
        .agg(*exprs(*_ROLLUP_AGGREGATES))
    )


def by_turbine(samples: DataFrame, signals: tuple[str, ...] = SIGNALS) -> DataFrame:
    """Pivot to one row per turbine and bucket, with the time-weighted average of each signal."""
    return (
        summarize(samples.filter(f"{_HAS_SIGNAL} AND {is_in(_SIGNAL, signals)}"))
        .selectExpr("*", f"{_TURBINE} AS turbine", f"{_SIGNAL} AS signal")
        # A turbine's signals are spread across partitions, so map-side aggregation would barely
        # reduce the data and would buffer a wide row for each of their buckets.
        .repartition("turbine", "bucket_start")
        .groupBy("turbine", "bucket_start")
        .agg(
            *exprs(
                *(
                    f"max(IF(signal = '{signal}', avg_reading, NULL)) AS {signal}"
                    for signal in signals
                ),
                "int(count(*)) AS signal_count",
            )
        )
    )


def summarize_during_outages(outages: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate the buckets fully contained in each outage, for each tag of its turbine.

    An outage with no end time is ongoing. Outages are first clipped to the time range of their
    turbine's `samples`, then each joins to only a few blocks of buckets, regardless of duration.

    The task count is based on the number of buckets the tags span, which is computed first. Input
    size is a poor proxy: a sensor sampled twice a day produces 72 buckets per sample.
    """

    def to_bucket_no(ts_expr: str, round_fn=floor_to) -> str:
        return f"({round_fn(f'unix_micros({ts_expr})', BUCKET_MICROS)} DIV {BUCKET_MICROS}L)"

    tag_ranges, metrics = checkpoint_with_metrics(
        samples.groupBy("tag")
        .agg(
            *exprs(
                f"{to_bucket_no('min(ts)')} AS reports_from",
                f"{to_bucket_no('max(ts)')} + 1 AS reports_until",
            )
        )
        .filter(_HAS_SIGNAL),
        n_buckets="coalesce(sum(reports_until - reports_from), 0)",
    )
    spark = samples.sparkSession
    min_partitions = metrics["n_buckets"] // _BUCKETS_PER_TASK
    ensure_min_shuffle_partitions(spark, min_partitions)
    n_tasks = max(min_partitions, spark.sparkContext.defaultParallelism)

    turbine_ranges = tag_ranges.groupBy(*exprs(f"{_TURBINE} AS turbine")).agg(
        *exprs(
            "min(reports_from) AS reports_from", "max(reports_until) AS reports_until"
        )
    )
    turbine_outages = outages.filter("started_at IS NOT NULL").selectExpr(
        *CLAIM_KEY,
        "concat(global_plant_code, '.', unit_number) AS turbine",
        "started_at",
        "ended_at",
    )
    clipped_outages = match(turbine_outages, turbine_ranges, ["turbine"]).selectExpr(
        *CLAIM_KEY,
        "turbine",
        f"greatest({to_bucket_no('started_at', ceil_to)}, reports_from) AS opens",
        f"least({to_bucket_no('ended_at')}, reports_until) AS closes",
    )
    buckets = summarize(samples.filter(_HAS_SIGNAL), n_tasks=n_tasks).selectExpr(
        "*", f"{to_bucket_no('bucket_start')} AS bucket_no", "1L AS bucket_count"
    )
    blocks = (
        explode_points_to_blocks(buckets, "bucket_no")
        .groupBy("tag", *BLOCK_KEY)
        .agg(*exprs(f"{_TURBINE} AS turbine", *_ROLLUP_AGGREGATES))
    )
    return (
        explode_intervals_to_blocks(clipped_outages, "opens", "closes")
        .join(blocks, ["turbine", *BLOCK_KEY])
        .groupBy(*CLAIM_KEY, "tag")
        .agg(*exprs(*_ROLLUP_AGGREGATES))
        .drop("covered_seconds")
    )
