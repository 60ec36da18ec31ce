"""The context of a single job run: its inputs, output tables and metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from wattledger.folders import Location
from wattledger.functions.sql import exprs
from wattledger.session import configure, run_in_parallel, new_shared_path
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.tables import SnapshotTable, Table
from wattledger.sources.landing import LandingZone

log = logging.getLogger("wattledger")

_LABEL_FORMAT = "%Y%m%d_%H%M%S"


class Run:
    """Context shared by the steps of a job.

    A run writes each table at most once. When restarted with the same output folder and run
    timestamp, it reads back the completed tables and writes only the remaining ones.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = configure(spark)
        self.settings = settings
        self.landed = LandingZone(spark, data_dir, settings.stored_inputs)
        self.output = Location(
            spark, str(settings.output_dir or new_shared_path(spark))
        )
        run_at = settings.run_at or self._unused_time()
        self.run_at = (
            run_at.astimezone(UTC) if run_at.tzinfo else run_at.replace(tzinfo=UTC)
        )
        self.label = self.run_at.strftime(_LABEL_FORMAT)
        self.figures: dict[str, dict[str, Any]] = {}
        log.info(
            "Run at %s, with output folder %s",
            self.run_at.isoformat(),
            self.output.path,
        )

    def table(self, name: str) -> SnapshotTable:
        """Return the snapshot table `name`, which each run replaces."""
        return SnapshotTable(self.output / name)

    def store(self, name: str, df: DataFrame, **metrics: str) -> DataFrame:
        """Replace the table `name` with `df` and return the rows read back from storage."""
        table = self.table(name)
        self.write(table, df, **metrics)
        return table.read_label(self.label, df.schema)

    def report(
        self, name: str, issues: DataFrame, message: str, level: int = logging.WARNING
    ) -> DataFrame:
        """Store `issues` as the table `name`, and log the row count if it is nonzero."""
        stored = self.store(name, issues)
        self.warn(name, "row_count", message, level)
        return stored

    def warn(
        self, name: str, metric: str, message: str, level: int = logging.WARNING
    ) -> None:
        """Log a count metric recorded for the table `name`, unless it is zero."""
        if count := self.figures[name][metric]:
            log.log(level, "%d %s; see %s", count, message, (self.output / name).path)

    def write(self, table: Table, df: DataFrame, **metrics: str) -> None:
        """Write this run's version of `table` and record its metrics.

        `metrics` are named SQL aggregates, observed during the write to avoid an extra pass.
        """
        aggregates = exprs(
            "count(*) AS row_count",
            *(f"{sql} AS {name}" for name, sql in metrics.items()),
        )
        observation = Observation()
        if table.write(df.observe(observation, *aggregates), self.label):
            metric_values = observation.get
        else:
            log.warning("Run %s has already written %s", self.label, table.folder.path)
            metric_values = (
                table.read_label(self.label, df.schema)
                .agg(*aggregates)
                .first()
                .asDict()
            )
        step = table.folder.path.rsplit("/", 1)[-1]
        self.record(
            step, **metric_values, column_count=len(df.columns), columns=df.columns
        )

    def record(self, step: str, **metric_values: Any) -> None:
        """Log a step's metrics and write them as one JSON line under `run_metrics`."""
        line = json.dumps(
            {"run_at": self.run_at, "step": step, **metric_values}, default=str
        )
        (self.output / "run_metrics" / f"{self.label}-{step}.json").write_text(
            line + "\n"
        )
        log.info("%s", line)
        self.figures[step] = metric_values

    def together(self, *steps: Callable[[Run], Any]) -> list[Any]:
        """Run independent steps in parallel and return their results in order."""
        return run_in_parallel(self.spark, *(partial(step, self) for step in steps))

    def _unused_time(self) -> datetime:
        """Return the current second, or the next one not used by a run in this output folder."""
        run_at = datetime.now(UTC).replace(microsecond=0)
        while (self.output / "run_metrics").find(f"{run_at.strftime(_LABEL_FORMAT)}-*"):
            run_at += timedelta(seconds=1)
        return run_at
