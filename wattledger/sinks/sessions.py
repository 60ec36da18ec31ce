"""Stored sensor sessions: periods in which a sensor reported continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.folders import Location
from wattledger.operators.telemetry import feed
from wattledger.sinks.tables import LogTable


class SessionTable(LogTable):
    """A session log in which each write sessionizes its own batch without reading earlier data.

    Merging sessions is order-independent, so it is deferred to compaction and reads.
    """

    COLUMNS = "tag string, first_ts timestamp, last_ts timestamp, instant_count bigint"

    def __init__(self, folder: Location, gap_seconds: int) -> None:
        super().__init__(folder, ["tag", "first_ts"])
        self._gap = gap_seconds

    def add(self, timestamps: DataFrame, label: str) -> None:
        """Sessionize and append `timestamps` (tag, ts), which may arrive late.

        Rows must be distinct and must not have been added before.
        """
        self.append(
            self._standing(feed.build_session_spans(timestamps, self._gap)), label
        )

    def _standing(self, sessions: DataFrame) -> DataFrame:
        return feed.merge_sessions(sessions, self._gap)
