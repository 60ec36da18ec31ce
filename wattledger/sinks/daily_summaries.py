"""Stored 10-minute summaries, updated incrementally by tag and day.

Each tag and day is stored in up to three parts. The `inner` buckets depend only on that day's
samples. The `first` and `last` sampled buckets (the edges) also depend on the tag's previous and
next sample, which may be weeks away, and the `last` part includes the gap that follows. New samples
therefore only require recomputing their own days and the adjacent edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.folders import Location
from wattledger.operators.keyed import (
    KeyFilter,
    broadcast_if_small,
    match,
    filter_by_keys,
)
from wattledger.operators.telemetry import time_weighting
from wattledger.session import checkpoint, run_in_parallel
from wattledger.sinks.tables import UpsertTable, LogTable

SAMPLE_COLUMNS = ("sample_id", "tag", "ts", "reading")

_TAG_DAY_KEYS = ["tag", "day"]
_PART_KEYS = [*_TAG_DAY_KEYS, "part"]
_BUCKETS = """
    tag string, bucket_start timestamp, part string, avg_reading double, min_reading double,
    max_reading double, covered_seconds double, day date"""
_EDGES_SCHEMA = """
    tag string, day date, part string, bucket bigint, first_at bigint, first_reading double,
    last_at bigint, last_reading double, micros bigint, area double, low double, high double,
    earlier_at bigint, earlier_reading double, later_at bigint, later_reading double"""


class DailySummaryStore:
    """Stores summary buckets along with the samples and edges needed to recompute them.

    Adding a day later than all of a tag's stored days reads only that tag's row in `last_edges`.
    `max_gap` is as in `time_weighting.summarize`, and must not change for a given directory.
    """

    def __init__(self, folder: Location, max_gap: int | None = None) -> None:
        self._max_gap = max_gap
        self.samples = LogTable(folder / "samples", ["tag"], partition_by=["day"])
        self.buckets = UpsertTable(
            folder / "buckets", ["tag", "part"], partition_by=["day"]
        )
        self.edges = UpsertTable(folder / "edges", _PART_KEYS)
        self.last_edges = UpsertTable(folder / "last_edges", ["tag"])

    def add(
        self, samples: DataFrame, label: str, tag_days: DataFrame | None = None
    ) -> None:
        """Idempotently merge `samples`, including late-arriving ones, into the store.

        `samples` is scanned several times. If its distinct `tag` and `day` pairs are already
        computed, pass them as `tag_days` to save a scan.
        """
        samples = _with_day(samples)
        revised = self._revised(samples, tag_days)
        buckets = time_weighting.fill_buckets(
            revised, "day", "part", max_gap=self._max_gap
        )
        run_in_parallel(
            samples.sparkSession,
            lambda: self.samples.append(samples.hint("rebalance", "day"), label),
            lambda: self.buckets.upsert(buckets.hint("rebalance", "day"), label),
            lambda: self.edges.upsert(revised.filter("part != 'inner'"), label),
        )
        # Written last, so that a retry after a failure treats the same days as new.
        self.last_edges.upsert(revised.filter("later_at IS NULL"), label)

    def read(self, pending: DataFrame | None = None) -> DataFrame:
        """Return the summaries, including the effect of any `pending` samples not yet stored."""
        buckets = self.buckets.read(_BUCKETS)
        if pending is not None:
            revised = self._revised(_with_day(pending))
            revised_keys = broadcast_if_small(revised.select(_PART_KEYS).distinct())
            provisional = time_weighting.fill_buckets(
                revised, "day", "part", max_gap=self._max_gap
            )
            buckets = match(buckets, revised_keys, _PART_KEYS, "left_anti").unionByName(
                provisional
            )
        return time_weighting.filter_covered_buckets(buckets)

    def _revised(
        self, samples: DataFrame, tag_days: DataFrame | None = None
    ) -> DataFrame:
        """Recompute the sampled buckets for the days in `samples` and the adjacent stored edges."""
        if tag_days is None:
            tag_days = checkpoint(samples.select(_TAG_DAY_KEYS).distinct())
        edges = checkpoint(
            filter_by_keys(self.last_edges.read(_EDGES_SCHEMA), tag_days, ["tag"])
        )
        with_last_day = tag_days.join(edges.selectExpr("tag", "day AS last_day"), "tag")
        late_filter = KeyFilter(
            with_last_day.filter("day <= last_day"), _TAG_DAY_KEYS, day="day"
        )
        if not late_filter.is_empty:
            samples = samples.unionByName(
                late_filter.among(self.samples.read(samples.schema))
            )
            stored_edges = filter_by_keys(
                self.edges.read(_EDGES_SCHEMA), late_filter.keys, ["tag"]
            )
            edges = (
                edges.union(stored_edges)
                .dropDuplicates(_PART_KEYS)
                .join(tag_days, _TAG_DAY_KEYS, "left_anti")
            )
        new_buckets = time_weighting.bucket_sums(
            samples, max_gap=self._max_gap
        ).selectExpr("*", "date(timestamp_micros(bucket)) AS day", "true AS is_new")
        return checkpoint(
            _with_adjacent_buckets(
                new_buckets.unionByName(edges, allowMissingColumns=True)
            )
        )


def _with_day(samples: DataFrame) -> DataFrame:
    return samples.selectExpr(*SAMPLE_COLUMNS, "date(ts) AS day")


def _with_adjacent_buckets(buckets: DataFrame) -> DataFrame:
    """Return new buckets and those adjacent to them, with their part and neighbouring samples."""
    tag_window = "OVER (PARTITION BY tag ORDER BY bucket)"
    neighbour_exprs = (
        f"""IF(is_new OR {offset_fn}(is_new) {tag_window}, {offset_fn}({end}_{field}) {tag_window}, {side}_{field})
            AS {side}_{field}"""
        for offset_fn, end, side in [
            ("lag", "last", "earlier"),
            ("lead", "first", "later"),
        ]
        for field in ("at", "reading")
    )
    return (
        buckets.selectExpr(
            "* EXCEPT (is_new, part, earlier_at, earlier_reading, later_at, later_reading)",
            *neighbour_exprs,
            f"""coalesce(part, CASE
                WHEN NOT lead(day) {tag_window} <=> day THEN 'last'
                WHEN NOT lag(day) {tag_window} <=> day THEN 'first'
                ELSE 'inner'
            END) AS part""",
            f"is_new OR lag(is_new) {tag_window} OR lead(is_new) {tag_window} AS is_changed",
        )
        .filter("is_changed")
        .drop("is_changed")
    )
