"""The landing zone tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from wattledger.errors import InputError, MissingTableError
from wattledger.folders import Location
from wattledger.session import scale_scan_partitions, scale_shuffle_partitions
from wattledger.sinks.tables import AppendTable

_CELL_FIELDS = {
    "raw_value": "string",
    "display_value": "string",
    "formula": "string",
    "hyperlink": "struct<url: string>",
}


def _build_snapshot_schema(cell_fields: Iterable[str]) -> str:
    cell_ddl = "".join(f", {name}: {_CELL_FIELDS[name]}" for name in cell_fields)
    return f"""
        snapshot_id bigint, portfolio_id bigint, sheet_id bigint, sheet_name string,
        fetched_at timestamp,
        sheet_columns array<struct<
            column_id: bigint, title: string, column_type: string, column_index: int,
            formula: string>>,
        sheet_rows array<struct<
            row_id: bigint, row_no: int, parent_id: bigint, sibling_id: bigint, indent: int,
            cells: array<struct<column_id: bigint{cell_ddl}>>>>"""


# The first column of a feed is its ingestion id. Rows with the same id are exact duplicates.
SCHEMAS = {
    "sheet_snapshots": _build_snapshot_schema(_CELL_FIELDS),
    "price_history": """
        entry_id bigint, portfolio_id bigint, element_code string, plant_name string,
        global_plant_code string, plant_code string, subplant bigint,
        price_start_date timestamp_ntz, threshold_price double""",
    "outage_records": """
        fetch_id bigint, portfolio_id bigint, fetched_at timestamp, record_json string""",
    "record_id_pages": """
        page_id bigint, portfolio_id bigint, fetched_at timestamp, response_json string""",
    "manual_claims": "portfolio_id bigint, claim_id string",
    "record_fields": "field_id string, field_label string, field_type string",
    "field_mapping": "entry_no bigint, source_field string, target_title string",
    "write_acks": """
        ack_id bigint, portfolio_id bigint, run_at timestamp, claim_id string, write_kind string,
        template_idx int, batch_no bigint, attempt int, outcome string, sheet_row_id bigint,
        new_row_id bigint, error_msg string, processed_at timestamp""",
    "turbine_tags": "line_id bigint, file_name string, tag string",
    "tag_lookups": "lookup_id bigint, fetched_at timestamp, http_status int, response_json string",
    "summary_responses": """
        response_id bigint, range_start timestamp, range_end timestamp, fetched_at timestamp,
        http_status int, response_json string""",
    "sensor_samples": """
        sample_id bigint, tag string, ts timestamp, reading double, received_at timestamp""",
}

# Maps a declared type to a stored type that Spark can read as it without loss.
_COMPATIBLE_TYPES = {
    "bigint": "int",
    "timestamp": "timestamp_ntz",
    "timestamp_ntz": "timestamp",
}

# Compressed JSON of this size takes a core seconds to parse, yet Spark would not split it.
_SMALL_TABLE_BYTES_PER_CORE = 4 * 1024 * 1024


class LandingZone:
    """A folder with one Parquet file or folder, `<table>.parquet`, per landed table.

    `table_paths` maps each table that a load job has written elsewhere to its folder.
    Reading a table scales the session's partitioning to its size; see `scale_scan_partitions` and
    `scale_shuffle_partitions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_paths: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Location(spark, str(data_dir))
        self._stored = {
            name: Location(spark, path) for name, path in (table_paths or {}).items()
        }
        if unknown_tables := self._stored.keys() - SCHEMAS.keys():
            raise InputError(f"No job reads a table named {min(unknown_tables)}")

    def files(self, name: str) -> Location:
        """Return a subfolder of raw service files. Raise `InputError` if it does not exist."""
        folder = self._folder / name
        if not folder.exists():
            raise InputError(f"The folder {folder.path} is missing")
        return folder

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raise `InputError` if it does not exist."""
        return self._read(name, SCHEMAS[name])

    def snapshots(self, *cell_fields: str) -> DataFrame:
        """Read `sheet_snapshots` with only the column id and `cell_fields` of each cell.

        Spark does not prune the fields of exploded nested arrays, so the read schema does it.
        """
        return self._read("sheet_snapshots", _build_snapshot_schema(cell_fields))

    def documents(self, name: str) -> DataFrame:
        """Read a feed of JSON documents, repartitioning it if the scan would not use all cores."""
        df = self.table(name)
        n_cores = self._spark.sparkContext.defaultParallelism
        n_files, n_bytes = self.usage(name)
        if n_files < n_cores and n_bytes < n_cores * _SMALL_TABLE_BYTES_PER_CORE:
            return df.repartition(n_cores, df.columns[0])
        return df

    def usage(self, name: str) -> tuple[int, int]:
        """Return the table's file count and total size in bytes."""
        return self._existing(name).usage()

    def schema_problems(self, name: str) -> list[str]:
        """List mismatches between the table's files and declared schema, ignoring extra fields."""
        try:
            schema = self._read(name, None).schema
        except (AnalysisException, InputError, MissingTableError):
            return [f"{name} is missing"]
        actual_types = _get_leaf_types(name, schema)
        return [
            f"{path} is {actual_types.get(path, 'missing')}, expected {expected_type}"
            for path, expected_type in _get_leaf_types(
                name, self.table(name).schema
            ).items()
            if actual_types.get(path)
            not in (expected_type, _COMPATIBLE_TYPES.get(expected_type, expected_type))
        ]

    def _read(self, name: str, schema: str | None) -> DataFrame:
        location = self._existing(name)
        reader = self._spark.read
        _, n_bytes = location.usage()
        scale_scan_partitions(self._spark, n_bytes)
        scale_shuffle_partitions(self._spark, n_bytes)
        if name in self._stored:
            return AppendTable(location).read(schema)
        return (reader.schema(schema) if schema else reader).parquet(location.pattern)

    def _existing(self, name: str) -> Location:
        location = self._location(name)
        if not location.exists():
            raise InputError(f"Table {name} is missing at {location.path}")
        return location

    def _location(self, name: str) -> Location:
        return self._stored.get(name, self._folder / f"{name}.parquet")


def _get_leaf_types(path: str, data_type: DataType) -> dict[str, str]:
    """Flatten a nested type to its scalar types, keyed by paths like `table.list[].field`."""
    if isinstance(data_type, ArrayType):
        return _get_leaf_types(f"{path}[]", data_type.elementType)
    if isinstance(data_type, StructType):
        field_types = (
            _get_leaf_types(f"{path}.{field.name}", field.dataType)
            for field in data_type
        )
        return {
            leaf_path: type_name
            for leaf_types in field_types
            for leaf_path, type_name in leaf_types.items()
        }
    return {path: data_type.simpleString()}
