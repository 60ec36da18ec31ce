"""Incrementally update the 10-minute summaries and the sensor reporting sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import InputError
from wattledger.functions.dates import (
    DAY_MICROS,
    MICROS_PER_SECOND,
    month_partition_columns,
)
from wattledger.functions.numbers import floor_to
from wattledger.functions.sql import exprs
from wattledger.operators.keyed import keep_first_per_key, filter_by_keys
from wattledger.operators.telemetry import feed, landed
from wattledger.run import Run
from wattledger.session import checkpoint_with_metrics, run_in_parallel
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.daily_summaries import SAMPLE_COLUMNS, DailySummaryStore
from wattledger.sinks.sessions import SessionTable
from wattledger.sinks.tables import (
    MONTH_PARTITION_COLUMNS,
    UpsertTable,
    LogTable,
    SnapshotTable,
)
from wattledger.sources import historian
from wattledger.streaming.base import Stream, cached

_TAG_DAY_KEYS = ["tag", "day"]


class SummaryStream(Stream):
    """Buffers recent samples and writes each day's summaries once the watermark passes that day.

    Open days are buffered in Parquet because a state store would need several lookups and writes
    per sample. Late samples update closed days immediately. The `result` also includes open days.
    """

    name = "summary_stream"
    feeds = {"sensor_samples": "unix_micros(received_at)"}

    # Cap event time at arrival time so one sensor's clock skew cannot close days for all sensors.
    _EVENT_TIME = "least(ts, received_at)"
    _WAITING = (
        "sample_id bigint, tag string, ts timestamp, reading double, event_day date"
    )

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.summaries = DailySummaryStore(
            self.folder, run.settings.telemetry.max_gap_seconds
        )
        self.waiting = LogTable(
            self.folder / "waiting", ["tag"], partition_by=["event_day"]
        )
        self._closed_until = SnapshotTable(self.folder / "closed_until")
        self._delay = run.settings.streams.watermark_delay_seconds
        if (self.checkpoint / "state").exists():
            raise InputError(
                f"{self.folder.path} has an older layout; use a new output folder"
            )

    def apply(self, batch: DataFrame, label: str) -> None:
        old_watermark = self._watermark()
        tag_days, new_watermark = self._days_reached(batch, old_watermark)
        samples = batch.selectExpr(
            *SAMPLE_COLUMNS, f"date({self._EVENT_TIME}) AS event_day"
        )
        self.waiting.append(samples.filter(_is_day_open(new_watermark)), label)
        buffered = self._open_at(old_watermark)
        is_closed = f"({_is_day_open(new_watermark)}) IS NOT TRUE"
        tag_days = tag_days.unionByName(
            buffered.selectExpr("tag", "date(ts) AS day", "event_day")
        )
        closed_days, metrics = checkpoint_with_metrics(
            tag_days.filter(is_closed).select(_TAG_DAY_KEYS).distinct(), n="count(*)"
        )
        if metrics["n"]:
            self.summaries.add(
                samples.unionByName(buffered).filter(is_closed), label, closed_days
            )
        # Advance the watermark last, so a retried batch closes the same days.
        if new_watermark > old_watermark:
            self._closed_until.write(
                self.run.spark.sql(f"SELECT {new_watermark}L AS until"), label
            )

    def result(self) -> DataFrame:
        return self.summaries.read(self._open_at(self._watermark()))

    def _days_reached(self, batch: DataFrame, watermark: int) -> tuple[DataFrame, int]:
        """Compute the batch's distinct tags and days and the new watermark in a single pass."""
        tag_days = batch.groupBy(
            *exprs("tag", "date(ts) AS day", f"date({self._EVENT_TIME}) AS event_day")
        ).agg(*exprs(f"max(unix_micros({self._EVENT_TIME})) AS event_at"))
        watermark_expr = floor_to(
            f"(max(event_at) - {self._delay * MICROS_PER_SECOND}L)", DAY_MICROS
        )
        tag_days, metrics = checkpoint_with_metrics(
            tag_days, until=f"greatest({watermark_expr}, {watermark}L)"
        )
        return tag_days.drop("event_at"), metrics["until"]

    def _watermark(self) -> int:
        """Return the start of the earliest open day, in epoch microseconds."""
        (watermark,) = self._closed_until.read("until bigint").first() or (0,)
        return watermark

    def _open_at(self, watermark: int) -> DataFrame:
        return self.waiting.read(self._WAITING).filter(_is_day_open(watermark))


class SessionStream(Stream):
    """Deduplicates sample timestamps and merges the new ones into each tag's stored sessions."""

    name = "session_stream"
    feeds = {"sensor_samples": "unix_micros(received_at)"}

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.instants = LogTable(self.folder / "instants", _TAG_DAY_KEYS)
        gap_seconds = run.settings.telemetry.session_gap_seconds
        self.sessions = SessionTable(self.folder / "spans", gap_seconds)
        if (self.folder / "sessions").exists():
            raise InputError(
                f"{self.folder.path} has an older layout; use a new output folder"
            )

    def apply(self, batch: DataFrame, label: str) -> None:
        incoming = batch.selectExpr("tag", "ts", "date(ts) AS day")
        existing = filter_by_keys(
            self.instants.read(incoming.schema), incoming, _TAG_DAY_KEYS, day="day"
        )
        new_timestamps = incoming.distinct().join(
            existing, incoming.columns, "left_anti"
        )
        self.instants.append(new_timestamps, label)
        self.sessions.add(self.instants.read_label(label, incoming.schema), label)

    def result(self) -> DataFrame:
        return self.sessions.read(SessionTable.COLUMNS)


class LandedSummaryStream(Stream):
    """Upserts historian summary values into a table partitioned by month.

    The most recently fetched value is kept for each tag, bucket and summary type.
    """

    name = "landed_summary_stream"
    feeds = {"summary_responses": "response_id"}

    _FIGURE = ("tag", "bucket_start", "summary_type")
    _LATEST_FIRST = "fetched_at DESC, response_id"
    _FIGURES = """
        tag string, bucket_start timestamp, summary_type string, figure double,
        fetched_at timestamp, response_id bigint, data_year int, data_month int"""

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.figures = UpsertTable(
            self.folder / "figures",
            self._FIGURE,
            prefer=[self._LATEST_FIRST],
            partition_by=MONTH_PARTITION_COLUMNS,
        )
        self.rejects = UpsertTable(self.folder / "rejects", ["response_id"])

    def apply(self, batch: DataFrame, label: str) -> None:
        with cached(historian.summary_entries(batch)) as entries:
            valid_items = landed.filter_valid_items(
                historian.filter_valid_entries(entries)
            )
            latest_stats = keep_first_per_key(
                valid_items, self._FIGURE, self._LATEST_FIRST
            ).selectExpr(
                *self._FIGURE,
                "figure",
                "fetched_at",
                "response_id",
                *month_partition_columns("bucket_start"),
            )
            run_in_parallel(
                self.run.spark,
                lambda: self.figures.upsert(latest_stats, label),
                lambda: self.rejects.upsert(
                    historian.count_rejected_entries(entries), label
                ),
            )

    def result(self) -> DataFrame:
        return landed.pivot_latest_stats(
            self.figures.read(self._FIGURES), ["tag", "bucket_start"]
        )


def stream_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the landed samples into stored 10-minute summaries, updating them for late data."""
    return SummaryStream(Run(spark, data_dir, settings)).replay()


def stream_tag_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize the landed samples into periods of uninterrupted reporting for each sensor."""
    return SessionStream(Run(spark, data_dir, settings)).replay()


def stream_landed_summaries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream historian responses into a table partitioned by month.

    Return one row per tag and time bucket.
    """
    return LandedSummaryStream(Run(spark, data_dir, settings)).replay()


def _is_day_open(watermark: int) -> str:
    return f"event_day >= date(timestamp_micros({watermark}L))"
