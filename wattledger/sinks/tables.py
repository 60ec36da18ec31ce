"""Versioned tables that an interrupted job cannot leave partially written or duplicated.

Every write goes to a new folder, `<table>/version=<number>-<label>`, and is committed only once
Spark has written its `_SUCCESS` marker there. The label identifies the run or micro-batch, and a
label that already has a version is skipped. That makes each write atomic and idempotent on any file
system, and lets a job read a table while overwriting it. Old versions are never deleted here.

The table types differ only in which versions they read.
"""

from __future__ import annotations

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from wattledger.errors import MissingTableError
from wattledger.folders import Location
from wattledger.functions.sql import exprs, is_in, literal
from wattledger.sources.files import CSV_DIALECT

Schema = StructType | str | None

MONTH_PARTITION_COLUMNS = ("data_year", "data_month")


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options shared by its reader and writer."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
# Keep pages small: a page is the smallest unit that a filter on the sort columns has to read.
_SEEKABLE_PARQUET = FileFormat("parquet", {"parquet.page.row.count.limit": "1000"})
CSV = FileFormat("csv", {**CSV_DIALECT, "lineSep": "\n", "mode": "FAILFAST"})
JSON_LINES = FileFormat(
    "json", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "mode": "FAILFAST"}
)


class Table(ABC):
    """Base class for a table stored as a sequence of versions."""

    def __init__(
        self,
        folder: Location,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.folder = folder
        self._files = file_format
        self._partition_by = list(partition_by)

    def versions(self) -> list[str]:
        """Return the folder names of the committed versions, oldest first."""
        return [
            marker.split("/")[0] for marker in self.folder.find("version=*/_SUCCESS")
        ]

    def version_of(self, label: str) -> str | None:
        """Return the folder name of the version committed under `label`, if any."""
        return next(
            (name for name in self.versions() if _parse_version_label(name) == label),
            None,
        )

    def write(self, df: DataFrame, label: str) -> bool:
        """Write `df` as a new version unless `label` is committed. Return whether it wrote."""
        if self.version_of(label):
            return False
        next_number = (
            max(map(_parse_version_number, self.folder.find("version=*")), default=0)
            + 1
        )
        writer = (
            df.write.format(self._files.name)
            .options(**self._files.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(self._partition_by)
        )
        self._save(writer, (self.folder / f"version={next_number:09d}-{label}").path)
        return True

    def read_label(self, label: str, schema: Schema = None) -> DataFrame:
        """Read the version written under `label`. Raise `MissingTableError` if there is none."""
        version = self.version_of(label)
        if version is None:
            raise MissingTableError(f"{self.folder.path} has no version for {label}")
        return self._load([version], schema).drop("version")

    def read(self, schema: Schema = None) -> DataFrame:
        """Read the table. Given a schema, a table that was never written reads as empty."""
        return self._load(self._live_folders(), schema).drop("version")

    def read_marking(
        self, label: str, flag_column: str, schema: Schema = None
    ) -> DataFrame:
        """Read the table, adding a boolean `flag_column` for the rows written under `label`."""
        df = self._load(self._live_folders(), schema)
        flag_expr = (
            f"endswith(version, '-{label}')" if "version" in df.columns else "false"
        )
        return df.selectExpr("*", f"{flag_expr} AS {flag_column}").drop("version")

    def superseded(self) -> list[str]:
        """Return the paths of the versions that `read` no longer uses, for a retention policy."""
        versions = self.versions()
        live_versions = {folder.split("/")[0] for folder in self._live_folders()}
        return [
            (self.folder / name).path for name in versions if name not in live_versions
        ]

    @abstractmethod
    def _live_folders(self) -> list[str]:
        """Return the folders that currently make up the table, relative to its root."""

    def _pieces(self, rank: Callable[[str], int]) -> list[list[str]]:
        """Return the live folders per partition. Each supersedes earlier ones of lower `rank`."""
        committed = set(self.versions())
        folders_by_partition = {}
        for folder in self.folder.find(
            "=*/".join(["version", *self._partition_by]) + "=*"
        ):
            version, _, partition = folder.partition("/")
            if version in committed:
                partition_folders = folders_by_partition.setdefault(partition, [])
                while partition_folders and rank(partition_folders[-1]) < rank(folder):
                    partition_folders.pop()
                partition_folders.append(folder)
        return list(folders_by_partition.values())

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.save(path)

    def _load(self, folders: Sequence[str], schema: Schema) -> DataFrame:
        reader = self.folder.spark.read.format(self._files.name).options(
            **self._files.options
        )
        if schema is not None:
            reader = reader.schema(schema)
        if folders:
            reader = reader.option("basePath", self.folder.path)
        elif schema is None:
            raise MissingTableError(f"Nothing is stored at {self.folder.path}")
        return reader.load([(self.folder / name).pattern for name in folders])


class SnapshotTable(Table):
    """A table that each write overwrites in full."""

    def _live_folders(self) -> list[str]:
        return self.versions()[-1:]


class AppendTable(Table):
    """An append-only table: each write adds rows and leaves existing ones unchanged."""

    _TALLY = "_rows_so_far-"
    _THROUGH = "through_"

    def _live_folders(self) -> list[str]:
        return self.versions()

    def row_count(self, schema: Schema = None) -> int:
        """Return the row count, caching it in the latest version so each is scanned only once."""
        markers = self.folder.find(f"version=*/{self._TALLY}*")
        last_counted, cached_count = (
            markers[-1].split(f"/{self._TALLY}") if markers else ("", "0")
        )
        total = int(cached_count)
        if new_versions := [name for name in self.versions() if name > last_counted]:
            total += self._load(new_versions, schema).count()
            (self.folder / new_versions[-1] / f"{self._TALLY}{total}").write_text("")
        return total

    def unstored(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose `key` is not in the table yet."""
        if not self.versions():
            return df
        existing_keys_df = self.read(df.schema).select(key).distinct()
        return df.join(existing_keys_df, key, "left_anti").select(df.columns)

    def bring_up(
        self,
        target: Table,
        write_fn: Callable[[DataFrame, str], object],
        schema: Schema = None,
    ) -> None:
        """Call `write_fn` with any rows that `target` has not processed, and the label to use."""
        label_parts = (
            _parse_version_label(version).partition(self._THROUGH)
            for version in target.versions()
        )
        high_water_mark = max(
            (int(number) for _, separator, number in label_parts if separator),
            default=0,
        )
        if new_versions := [
            version
            for version in self.versions()
            if _parse_version_number(version) > high_water_mark
        ]:
            write_fn(
                self._load(new_versions, schema),
                f"{self._THROUGH}{_parse_version_number(new_versions[-1])}",
            )


class PartitionedTable(Table):
    """A table with dynamic partition overwrite: a write replaces only the partitions in it."""

    def _live_folders(self) -> list[str]:
        return [latest for (latest,) in self._pieces(_parse_version_number)]


class MonthlyTable(PartitionedTable):
    """A `PartitionedTable` partitioned by calendar month."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder, partition_by=MONTH_PARTITION_COLUMNS)


class LogTable(Table):
    """A log-structured table whose writes append rows, sorted by `order` for data skipping.

    Compaction is tiered: once a partition has too many segments of one level, they are compacted
    into one segment of the next. Older segments and other partitions are untouched, so read and
    write amplification both grow only logarithmically with the number of writes.
    """

    MAX_MERGED_VERSIONS = 50

    def __init__(
        self, folder: Location, order: Sequence[str], partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(folder, _SEEKABLE_PARQUET, partition_by)
        self._order = [*partition_by, *order]

    def append(self, df: DataFrame, label: str) -> None:
        """Write `df`, then compact any partition with too many segments of one level."""
        self.write(self._arranged(df, 0), label)
        for level in count(1):
            if not (folders := self._due_for(level)):
                return
            compacted_df = self._arranged(self._merged(folders, df.schema), level)
            self.write(
                compacted_df,
                f"fold{level}_{_parse_version_number(self.versions()[-1])}",
            )

    def read(self, schema: Schema = None) -> DataFrame:
        return self._merged(self._live_folders(), schema)

    def _merged(self, folders: Sequence[str], schema: Schema) -> DataFrame:
        df = self._load(folders, schema)
        if (
            len({folder.split("/")[0] for folder in folders}) > 1
            and "version" in df.columns
        ):
            df = self._standing(df)
        return df.drop("version")

    def _standing(self, df: DataFrame) -> DataFrame:
        """Return the rows to keep when merging several versions."""
        return df

    def _arranged(self, df: DataFrame, level: int) -> DataFrame:
        """Partition and sort `df` for writing as a segment of compaction `level`."""
        return (
            df.orderBy(self._order) if level else df.sortWithinPartitions(self._order)
        )

    def _due_for(self, level: int) -> list[str]:
        """Return the folders that are due to be compacted into `level`."""
        return [
            folder
            for partition_folders in self._pieces(_get_compaction_level)
            if [*map(_get_compaction_level, partition_folders)].count(level - 1)
            > self.MAX_MERGED_VERSIONS
            for folder in partition_folders
            if _get_compaction_level(folder) < level
        ]

    def _live_folders(self) -> list[str]:
        return [
            folder
            for partition_folders in self._pieces(_get_compaction_level)
            for folder in partition_folders
        ]


class UpsertTable(LogTable):
    """A merge-on-read table, where the cost of an upsert depends only on its own size.

    Among rows with the same `keys`, those ranked first by the SQL ordering `prefer` are kept. By
    default these are all the rows from the latest write that contains the key.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        prefer: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(folder, keys, partition_by)
        self._merge = (
            f"PARTITION BY {', '.join([*keys, *partition_by])} "
            f"ORDER BY {', '.join([*prefer, 'version DESC'])}"
        )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert `df`. Its rows supersede lower-ranked rows with the same key."""
        self.append(df, label)

    def _standing(self, df: DataFrame) -> DataFrame:
        ranked_df = df.selectExpr("*", f"rank() OVER ({self._merge}) AS merge_rank")
        return ranked_df.filter("merge_rank = 1").drop("merge_rank")


class GroupedTable(LogTable):
    """A table whose writes replace whole groups, keyed by the `order` columns (never null).

    A group may be too large for one task, so its latest version is aggregated and joined back.
    """

    def _standing(self, df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(self._order).agg(*exprs("max(version) AS version"))
        return df.join(latest_df, latest_df.columns, "left_semi").select(df.columns)


class BucketedTable(LogTable):
    """A table of sorted buckets, bucketed by `key` so that a join on it does not shuffle the table.

    `create` fixes the number of buckets. Spark reads bucketing metadata only from its catalog, so
    the folder is registered there as an external table.
    """

    _BUCKETS = "_buckets-"

    def __init__(
        self, folder: Location, columns: str, key: str, order: Sequence[str]
    ) -> None:
        super().__init__(folder, order)
        self._columns, self._key = columns, key

    def create(self, n_buckets: int) -> None:
        """Set the bucket count to `n_buckets`, unless it is already set."""
        if not self.folder.find(f"{self._BUCKETS}*"):
            (self.folder / f"{self._BUCKETS}{n_buckets}").write_text("")

    def bucketed(self) -> DataFrame:
        """Read an already written table through the catalog, so the planner sees its bucketing."""
        spark = self.folder.spark
        table_name = _get_catalog_name(self.folder.path)
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({self._columns}, version string) USING parquet
            PARTITIONED BY (version) CLUSTERED BY ({self._key})
            SORTED BY ({', '.join(self._order)}) INTO {self._bucket_count()} BUCKETS
            LOCATION {literal(self.folder.qualified())}""")
        live_versions = [
            version.removeprefix("version=") for version in self._live_folders()
        ]
        partition_specs = " ".join(
            f"PARTITION (version = {literal(version)})" for version in live_versions
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        return (
            spark.table(table_name)
            .filter(is_in("version", live_versions))
            .drop("version")
        )

    def _arranged(self, df: DataFrame, level: int) -> DataFrame:
        return df.repartition(
            *exprs(f"pmod(hash({self._key}), {self._bucket_count()})")
        )

    def _bucket_count(self) -> int:
        return int(self.folder.find(f"{self._BUCKETS}*")[0].removeprefix(self._BUCKETS))

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        spark = self.folder.spark
        table_name = _get_catalog_name(path)
        bucketed_writer = writer.bucketBy(self._bucket_count(), self._key).sortBy(
            *self._order
        )
        bucketed_writer.saveAsTable(table_name, path=Location(spark, path).qualified())
        # The table is external, so dropping it keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")


def _get_catalog_name(path: str) -> str:
    return f"wattledger_{hashlib.sha256(path.encode()).hexdigest()[:20]}"


def _parse_version_number(version: str) -> int:
    return int(version.removeprefix("version=").split("-", 1)[0])


def _parse_version_label(version: str) -> str:
    return version.split("-", 1)[1]


def _get_compaction_level(folder: str) -> int:
    """Return 0 for a plain write, 1 for a compaction of plain writes, and so on."""
    label = _parse_version_label(folder)
    # Earlier releases wrote `compacted_` versions, each of which supersedes all previous ones.
    if label.startswith("compacted_"):
        return _parse_version_number(folder)
    level_match = re.match(r"fold(\d+)_", label)
    return int(level_match[1]) if level_match else 0
