"""Shared streaming logic: ingesting files from a landing folder and replaying landed tables."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattledger.folders import Location
from wattledger.functions.sql import exprs
from wattledger.run import Run, log
from wattledger.session import run_in_parallel
from wattledger.sinks.tables import SnapshotTable
from wattledger.sources.landing import SCHEMAS

# Keep files small: a single task shuffles and sorts each one, and nested rows expand to many times
# their size on disk.
_DELIVERY_FILE_BYTES = 4 << 20


class Stream(ABC):
    """Base class for streams that merge micro-batches into tables in the run's output folder.

    Spark's checkpoint assigns files to batches, and each table is written once per batch label.
    A batch that is retried after a restart therefore performs only its remaining writes.
    """

    name: ClassVar[str]
    # Maps each source table to an integer SQL expression that gives its arrival order.
    feeds: ClassVar[Mapping[str, str]]
    # Whether the result depends on arrival order. Files are not read in that order, so an ordered
    # stream processes all pending files in a single batch.
    is_ordered: ClassVar[bool] = False

    def __init__(self, run: Run) -> None:
        self.run = run
        self.folder = run.output / self.name
        self.checkpoint = self.folder / "checkpoint"

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Merge one micro-batch into the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, input_path: str, interval: str | None = None) -> StreamingQuery:
        """Start streaming the Parquet files under `input_path`, resuming from the checkpoint.

        With a trigger `interval` such as '5 minutes', the query keeps running; otherwise it stops
        after processing all available files. A stream with multiple source tables reads each from
        a subfolder named after the table.
        """
        root = Location(self.run.spark, input_path)
        is_multi_table = len(self.feeds) > 1
        folders = [root / table if is_multi_table else root for table in self.feeds]
        return self._start([folder.pattern for folder in folders], interval)

    def replay(self) -> DataFrame:
        """Replay the full landed tables in arrival order and return the `result`.

        Each table is split into `delivery` partitions in a single write. The query then runs to
        completion on one partition at a time. Use this to backfill a stream from historical data.
        """
        options = self.run.settings.streams
        n_deliveries = options.replay_deliveries
        if self.is_ordered:
            n_files = sum(self.run.landed.usage(table)[0] for table in self.feeds)
            n_deliveries = max(
                n_deliveries, math.ceil(n_files / options.max_files_per_batch)
            )
        write_tasks = (
            partial(self._write_deliveries, table, n_deliveries) for table in self.feeds
        )
        folders = run_in_parallel(self.run.spark, *write_tasks)
        for name in sorted(
            {name for folder in folders for name in folder.find("delivery=*")}
        ):
            # Use a glob because some source tables may not have this partition.
            self._start(
                [f"{folder.pattern}/{name}*" for folder in folders]
            ).awaitTermination()
        return self.result()

    @staticmethod
    def rows_of(batch: DataFrame, table: str) -> DataFrame:
        """Extract one source table's rows from a multi-table batch."""
        columns = StructType.fromDDL(SCHEMAS[table]).names
        return batch.filter(f"{columns[0]} IS NOT NULL").select(columns)

    def warn(self, df: DataFrame, column: str, message: str) -> None:
        """Log a warning with the number of rows where `column` is not null, if there are any."""
        if count := df.dropna(subset=[column]).count():
            log.warning("%d %s; see %s", count, message, self.folder.path)

    def _start(
        self, patterns: Sequence[str], interval: str | None = None
    ) -> StreamingQuery:
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        stream_df = reduce(union_by_name, map(self._follow, patterns, self.feeds))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch, batch_id: self.apply(batch, f"batch_{batch_id}")
            )
            .option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def _follow(self, pattern: str, table: str) -> DataFrame:
        reader = (
            self.run.spark.readStream.schema(SCHEMAS[table]).option(
                "recursiveFileLookup", "true"
            )
            # By default, Spark silently skips files more than a week older than the newest one.
            .option("maxFileAge", "36500d")
        )
        if not self.is_ordered:
            reader.option(
                "maxFilesPerTrigger", self.run.settings.streams.max_files_per_batch
            )
        return reader.parquet(pattern)

    def _write_deliveries(self, table: str, n_deliveries: int) -> Location:
        """Range-partition a landed table by arrival order and return the output folder.

        Writes up to `n_deliveries` consecutive partitions of roughly equal size.
        """
        _, n_bytes = self.run.landed.usage(table)
        n_files = 1 + n_bytes // (n_deliveries * _DELIVERY_FILE_BYTES)
        delivery_expr = (
            f"format_string('%09d', spark_partition_id() DIV {n_files}) AS delivery"
        )
        partitioned = self.run.landed.table(table).repartitionByRange(
            n_deliveries * n_files, *exprs(self.feeds[table])
        )
        inbox = SnapshotTable(self.folder / "inbox" / table, partition_by=["delivery"])
        inbox.write(partitioned.selectExpr("*", delivery_expr), "replay")
        return inbox.folder / inbox.version_of("replay")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist decoded rows for reuse across several writes. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
