import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests import awkward
from tests.builders import write_landed_tables
from tests.compare import collect_sorted_tuples
from wattledger import Settings, build_session
from wattledger.jobs import JOBS

# Disable the JVM's optimizing JIT compiler: its overhead outweighs the gain on many short queries.
JAVA_OPTIONS = (
    "-Xmx6g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("_JAVA_OPTIONS", JAVA_OPTIONS)
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet_dir():
    """Directory of the shared test dataset for a small fleet."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Directory of small tables with many ties, duplicates, nulls and malformed values."""
    return write_landed_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def close_prices_dir(spark, tmp_path_factory):
    """Directory with many price sheets per portfolio, whose prices differ by about the tolerance."""
    return write_landed_tables(
        tmp_path_factory.mktemp("close_prices"), **awkward.close_prices(seed=7)
    )


@pytest.fixture
def settings(tmp_path):
    """Settings with a fixed `run_at` and an isolated output directory, so a run can be retried."""
    return Settings(
        output_dir=str(tmp_path / "out"), run_at=datetime(2025, 6, 4, 8, tzinfo=UTC)
    )


@pytest.fixture
def run_job(spark, tmp_path_factory):
    """Run a job on the given tables and return all or selected columns as sorted tuples."""

    def run(job_name, *columns, **tables):
        data_dir = write_landed_tables(tmp_path_factory.mktemp(job_name), **tables)
        return collect_sorted_tuples(JOBS[job_name](spark, data_dir), *columns)

    return run


@pytest.fixture
def conf(spark):
    """Override Spark config options for one test and restore them afterwards."""
    original_values = {}

    def set_options(options):
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_values.items():
        spark.conf.set(key, value)
