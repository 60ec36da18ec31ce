"""Time-weighted 10-minute summaries of irregularly spaced samples.

A reading is valid until its tag's next sample, so a naive plan sorts each tag in a single task and
one skewed tag stalls the job. This module aggregates in two stages instead:

1. Shuffle the samples once, by tag and hour, and reduce each bucket to one row that aggregates the
   signal between its first and last sample.
2. Apply a per-tag window over those rows (at most one per tag and bucket) to add the segments that
   span from one bucket's last sample to a later bucket's first.

Timestamps are epoch microseconds until the final projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattledger.functions.dates import (
    BUCKET_MICROS,
    MICROS_PER_SECOND,
    Month,
    merge_month_ranges,
)
from wattledger.functions.numbers import finite_or_null, floor_to
from wattledger.functions.sql import array, exprs, literal
from wattledger.operators.telemetry.hours import (
    SAMPLE_HOUR,
    TAG_HOUR_KEY,
    merge_by_hour,
)
from wattledger.operators.telemetry.neighbours import select_samples_for_months
from wattledger.session import get_shuffle_partitions

STAT_COLUMNS = ("avg_reading", "min_reading", "max_reading")
SUMMARY_COLUMNS = ("tag", "bucket_start", *STAT_COLUMNS, "covered_seconds")

_TAG_HOUR_WINDOW = "OVER (PARTITION BY hour, tag ORDER BY at)"
# Longer gaps between samples are split into chunks of this length and filled in parallel.
_FILL_CHUNK_MICROS = 144 * BUCKET_MICROS


def summarize(
    samples: DataFrame,
    *,
    linear: bool = False,
    months: Sequence[Month] | None = None,
    max_gap: int | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute the time-weighted average, minimum and maximum per tag and bucket over covered time.

    Samples with the same tag and timestamp are deduplicated, keeping the highest id. A reading is
    forward-filled to the tag's next sample, however distant, or interpolated if `linear` is set.
    The last sample has zero duration, and a null or non-finite reading starts a gap. With `months`,
    only those months' buckets are produced, reading only their samples and the adjacent ones.

    With `max_gap`, intervals between samples more than that many seconds apart are not filled.
    With `n_tasks`, tags are spread over that many partitions for filling, regardless of input size.
    """
    if months is not None:
        samples = select_samples_for_months(samples, months, max_gap=max_gap)
    return summarize_selected_samples(
        samples, months, linear=linear, max_gap=max_gap, n_tasks=n_tasks
    )


def summarize_selected_samples(
    samples: DataFrame,
    months: Sequence[Month] | None,
    *,
    linear: bool = False,
    max_gap: int | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Like `summarize`, but for samples that have already been selected for `months`."""
    sampled_buckets = build_sampled_buckets(
        samples, linear=linear, max_gap=max_gap, n_tasks=n_tasks
    )
    return filter_covered_buckets(
        fill_buckets(sampled_buckets, linear=linear, months=months, max_gap=max_gap)
    )


def deduplicate_samples(samples: DataFrame, *, in_order: bool = False) -> DataFrame:
    """Keep the highest sample id per tag and timestamp `at`, setting non-finite readings to null.

    The result is partitioned by tag and `hour`, and with `in_order` is sorted by `at` within each.
    """
    points = samples.selectExpr(
        "tag",
        SAMPLE_HOUR,
        "unix_micros(ts) AS at",
        "sample_id",
        f"{finite_or_null('reading')} AS reading",
    )
    if not in_order:
        latest_aggs = (
            "max(sample_id) AS sample_id",
            "max_by(reading, sample_id) AS reading",
        )
        return merge_by_hour(points, ["at"], *latest_aggs)
    # A struct forces a sort-based aggregate, in the order that a window over `at` needs anyway.
    # Plain columns would load nearly all of the task's samples into two hash tables before the sort.
    struct_agg = "max_by(struct(sample_id, reading), sample_id) AS standing"
    return merge_by_hour(points, ["at"], struct_agg).select(
        *TAG_HOUR_KEY, "at", "standing.*"
    )


def bucket_sums(
    samples: DataFrame, *, linear: bool = False, max_gap: int | None = None
) -> DataFrame:
    """Return the first and last sample per tag and `bucket`, and the aggregates between them."""
    interior = _build_segment_exprs(
        "at", "reading", "until", "target", "at", "until", linear
    )
    is_valid_segment = f"until < bucket + {BUCKET_MICROS}L AND {_within_max_gap_expr('at', 'until', max_gap)}"
    return (
        deduplicate_samples(samples, in_order=True)
        .selectExpr("*", f"lead(at) {_TAG_HOUR_WINDOW} AS until")
        .selectExpr("*", f"{floor_to('at', BUCKET_MICROS)} AS bucket")
        .selectExpr(
            "* EXCEPT (until)",
            f"IF({is_valid_segment}, until, NULL) AS until",
            f"lead(reading) {_TAG_HOUR_WINDOW} AS target",
        )
        .groupBy(*TAG_HOUR_KEY, "bucket")
        .agg(
            *exprs(
                "min(at) AS first_at",
                "min_by(reading, at) AS first_reading",
                "max(at) AS last_at",
                "max_by(reading, at) AS last_reading",
                f"sum({interior.micros}) AS micros",
                f"sum({interior.area}) AS area",
                f"min({interior.low}) AS low",
                f"max({interior.high}) AS high",
            )
        )
        .drop("hour")
    )


def build_sampled_buckets(
    samples: DataFrame,
    *,
    linear: bool = False,
    max_gap: int | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return `bucket_sums` with the samples immediately before and after each bucket's own."""
    sums = bucket_sums(samples, linear=linear, max_gap=max_gap)
    if n_tasks is not None:
        sums = sums.repartition(n_tasks, "tag")
    # The window sees at most 144 rows per tag and day, regardless of the tag's sample count.
    tag_window = "OVER (PARTITION BY tag ORDER BY bucket)"
    return sums.selectExpr(
        "*",
        f"lag(last_at) {tag_window} AS earlier_at",
        f"lag(last_reading) {tag_window} AS earlier_reading",
        f"lead(first_at) {tag_window} AS later_at",
        f"lead(first_reading) {tag_window} AS later_reading",
    )


def fill_buckets(
    sampled_buckets: DataFrame,
    *passthrough_columns: str,
    linear: bool = False,
    months: Sequence[Month] | None = None,
    max_gap: int | None = None,
) -> DataFrame:
    """Summarize each sampled bucket and fill the empty buckets that its last reading covers.

    Each row inherits `passthrough_columns` from its source bucket. A sampled bucket with no
    coverage is kept, with zero `covered_seconds`.
    """
    if max_gap is not None:
        sampled_buckets = _cut_at_gaps(sampled_buckets, max_gap)
    fill_from = "bucket"
    fill_to = f"""IF(last_reading IS NULL OR later_at IS NULL,
        bucket, {floor_to('later_at', BUCKET_MICROS)} - 1)"""
    if months is not None:
        month_ranges = array(
            f"struct(unix_micros({literal(start)}) AS opens, unix_micros({literal(end)}) AS closes)"
            for start, end in merge_month_ranges(months)
        )
        fill_from = f"greatest({fill_from}, opens)"
        fill_to = f"least({fill_to}, closes - 1)"
        sampled_buckets = sampled_buckets.selectExpr(
            "*", f"inline({month_ranges})"
        ).filter(f"{fill_from} <= {fill_to}")

    leading = _build_segment_exprs(
        "earlier_at",
        "earlier_reading",
        "first_at",
        "first_reading",
        "start",
        "first_at",
        linear,
    )
    trailing_start = "greatest(last_at, start)"
    trailing_end = f"least(later_at, start + {BUCKET_MICROS}L)"
    trailing = _build_segment_exprs(
        "last_at",
        "last_reading",
        "later_at",
        "later_reading",
        trailing_start,
        trailing_end,
        linear,
    )
    interior = _SegmentExprs(
        *(f"IF(start = bucket, {column}, NULL)" for column in _SegmentExprs._fields)
    )
    micros, areas, lows, highs = zip(leading, interior, trailing)
    mean = f"try_divide(area, micros / {BUCKET_MICROS}D)"
    return (
        _split_fill_ranges(
            sampled_buckets.selectExpr(
                "*", f"{fill_from} AS fill_from", f"{fill_to} AS fill_to"
            )
        )
        .selectExpr(
            "*", f"explode(sequence(fill_from, fill_to, {BUCKET_MICROS}L)) AS start"
        )
        .selectExpr(
            "tag",
            "timestamp_micros(start) AS bucket_start",
            *passthrough_columns,
            f"{' + '.join(f'coalesce({term}, 0)' for term in micros)} AS micros",
            f"{' + '.join(f'coalesce({term}, 0)' for term in areas)} AS area",
            f"least({', '.join(lows)}) AS min_reading",
            f"greatest({', '.join(highs)}) AS max_reading",
        )
        .selectExpr(
            "* EXCEPT (micros, area)",
            f"least(greatest({mean}, min_reading), max_reading) AS avg_reading",
            f"micros / {MICROS_PER_SECOND}D AS covered_seconds",
        )
    )


def filter_covered_buckets(buckets: DataFrame) -> DataFrame:
    """Filter the output of `fill_buckets` to buckets with non-zero coverage."""
    return buckets.filter("covered_seconds > 0").select(*SUMMARY_COLUMNS)


def _within_max_gap_expr(at: str, until: str, max_gap: int | None) -> str:
    return (
        "true"
        if max_gap is None
        else f"{until} - {at} <= {max_gap * MICROS_PER_SECOND}L"
    )


def _cut_at_gaps(sampled_buckets: DataFrame, max_gap: int) -> DataFrame:
    """Prevent filling into or out of a sampled bucket across gaps longer than `max_gap` seconds."""
    prev_within_gap = _within_max_gap_expr("earlier_at", "first_at", max_gap)
    next_within_gap = _within_max_gap_expr("last_at", "later_at", max_gap)
    return sampled_buckets.selectExpr(
        "* EXCEPT (earlier_reading, later_at)",
        f"IF({prev_within_gap}, earlier_reading, NULL) AS earlier_reading",
        f"IF({next_within_gap}, later_at, NULL) AS later_at",
    )


def _split_fill_ranges(sampled_buckets: DataFrame) -> DataFrame:
    """Split long `fill_from` to `fill_to` ranges into one-day chunks and repartition the chunks."""
    is_long = f"fill_to - fill_from >= {_FILL_CHUNK_MICROS}L"
    # Set the count explicitly: AQE coalesces by input size, a poor predictor of the exploded size.
    n_tasks = get_shuffle_partitions(sampled_buckets.sparkSession)
    chunks = (
        sampled_buckets.filter(is_long)
        .selectExpr(
            "*",
            f"explode(sequence(fill_from, fill_to, {_FILL_CHUNK_MICROS}L)) AS stretch",
        )
        .repartition(n_tasks, "tag", "stretch")
        .selectExpr(
            "* EXCEPT (fill_from, fill_to, stretch)",
            "stretch AS fill_from",
            f"least(fill_to, stretch + {_FILL_CHUNK_MICROS - 1}L) AS fill_to",
        )
    )
    return sampled_buckets.filter(f"NOT {is_long}").unionByName(chunks)


class _SegmentExprs(NamedTuple):
    """SQL expressions for a segment's contribution to its bucket; all null if there is no signal."""

    micros: str
    # The integral, with time measured in bucket lengths so that finite readings cannot overflow it.
    area: str
    low: str
    high: str


def _build_segment_exprs(
    at: str,
    reading: str,
    until: str,
    next_reading: str,
    start: str,
    end: str,
    linear: bool,
) -> _SegmentExprs:
    """Build the expressions for the `start` to `end` segment between two consecutive samples."""

    def interpolate(time: str) -> str:
        fraction = f"(({time} - {at}) / ({until} - {at}))"
        interpolated = f"{reading} * (1 - {fraction}) + {next_reading} * {fraction}"
        return f"IF({next_reading} != {reading}, {interpolated}, {reading})"

    mean = low = high = reading
    if linear:
        start_value = interpolate(start)
        end_value = interpolate(end)
        mean = f"({start_value} / 2 + {end_value} / 2)"
        low = f"least({start_value}, {end_value})"
        high = f"greatest({start_value}, {end_value})"
    micros = f"({end} - {start})"
    is_covered = f"{reading} IS NOT NULL AND {until} IS NOT NULL AND {micros} > 0"
    terms = (micros, f"{mean} * ({micros} / {BUCKET_MICROS}D)", low, high)
    return _SegmentExprs(*(f"IF({is_covered}, {term}, NULL)" for term in terms))
