"""Tests that scan partitions scale with the samples table, keeping rows per task bounded."""

import pytest

from wattledger import session
from wattledger.jobs import JOBS
from wattledger.operators.telemetry import time_weighting
from wattledger.run import Run
from wattledger.streaming.telemetry import SessionStream

AGGREGATION_JOBS = [
    "fleet_run",
    "telemetry_monthly",
    "time_weighted_linear",
    "outage_telemetry",
    "summary_audit",
    "telemetry_rollup",
    "time_weighted_summary",
    "turbine_wide",
    "vibration_anomalies",
]


@pytest.fixture
def n_cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def strained(spark, awkward_dir, monkeypatch, n_cores):
    """Return a session whose scan size limit requires three tasks per core to read the samples."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.openCostInBytes", 1)
    _, n_bytes = Run(new_session, awkward_dir).landed.usage("sensor_samples")
    monkeypatch.setattr(session, "_STORED_BYTES_PER_SCAN", n_bytes // (3 * n_cores))
    return new_session


@pytest.mark.parametrize("job", AGGREGATION_JOBS)
def test_sample_scan_partition_size_is_bounded(
    strained, awkward_dir, monkeypatch, n_cores, job
):
    original_merge = time_weighting.merge_by_hour
    partition_counts = []

    def spy_merge(points_df, *args):
        partition_counts.append(points_df.rdd.getNumPartitions())
        return original_merge(points_df, *args)

    monkeypatch.setattr(time_weighting, "merge_by_hour", spy_merge)
    JOBS[job](strained, awkward_dir)
    assert min(partition_counts) > 2 * n_cores


def test_scan_config_is_unchanged_when_partitions_are_small_enough(spark):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    session.scale_scan_partitions(new_session, 1 << 20)
    assert new_session.conf.getAll == original_conf
    new_session.conf.set("spark.sql.files.minPartitionNum", 100_000)
    session.scale_scan_partitions(new_session, 1 << 40)
    assert new_session.conf.get("spark.sql.files.minPartitionNum") == "100000"


def test_session_stream_batch_partition_size_is_bounded(
    strained, awkward_dir, monkeypatch, n_cores
):
    stream = SessionStream(Run(strained, awkward_dir))
    partition_counts = []

    def record_partition_count(batch, label):
        partition_counts.append(batch.rdd.getNumPartitions())

    monkeypatch.setattr(stream, "apply", record_partition_count)
    stream.replay()
    assert min(partition_counts) > 2 * n_cores
