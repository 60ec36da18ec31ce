"""Helpers for comparing a job's output with the result of its reference SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattledger import plain_sql
from wattledger.sources.landing import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the landed tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).to_view(name)
        return conn.sql(sql).to_arrow_table()


def run_sql_file(name: str, data_dir: str | Path) -> list[dict]:
    """Run one of the package's SQL files and return the rows as dicts."""
    return run_sql(plain_sql.build_statement(name), data_dir).to_pylist()


def rows_of(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.selectExpr(*columns) if columns else df
    return _sort_rows(_to_tuples(selected_df.toArrow()))


def count_rows_scanned(df):
    """Execute `df` and return the number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


class SparkMetrics(NamedTuple):
    jobs: int
    rows_read: int


def measure_spark_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> SparkMetrics:
    """Run `action` and count the Spark jobs it triggers and the input rows their tasks read."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    retained_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    attempts = map(context.statusStore().lastStageAttempt, retained_stage_ids)
    return SparkMetrics(
        len(job_ids), sum(attempt.inputRecords() for attempt in attempts)
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's column names, types and rows match the query result."""
    assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _columns(actual) == _columns(expected)
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal ignoring order, comparing floats with a 1e-9 tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(column.name, format_type(column.type)) for column in table.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
        return exact_key, [
            (0,) if math.isnan(v) else (1, v) for v in row if isinstance(v, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
