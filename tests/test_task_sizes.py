"""Test that task count, rather than task size, grows with table size."""

import re

import pytest

from wattledger import session
from wattledger.jobs import JOBS
from wattledger.operators.telemetry import time_weighting
from wattledger.run import Run
from wattledger.streaming.claim_plan import ClaimPlanStream
from wattledger.streaming.prices import PriceStream
from wattledger.streaming.telemetry import SessionStream

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
AGGREGATION_JOBS = [
    "backfill_months",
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
def coarse(spark):
    """Return a new session configured with a single shuffle partition."""
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 1)
    return isolated_spark


def write_large_table(spark, data_dir, table_name, *columns):
    """Write a landed table of about 30 MB in few rows, using the long, incompressible `noise` column."""
    noise_expr = "array_join(transform(sequence(1, 160), n -> sha2(id || '-' || n, 256)), '') AS noise"
    df = spark.range(3000).selectExpr("id", noise_expr, "timestamp_seconds(id) AS at")
    df.selectExpr(*columns).write.parquet(str(data_dir / f"{table_name}.parquet"))
    return str(data_dir)


def test_shuffle_partitions_scale_with_input_size(coarse, tmp_path, capsys):
    data_dir = write_large_table(
        coarse, tmp_path, "sensor_samples", "id AS sample_id", "noise AS tag"
    )
    JOBS["time_weighted_summary"](coarse, data_dir).explain()
    partition_counts = re.findall(
        r"hashpartitioning\(hour#\w+, tag#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert min(map(int, partition_counts)) >= 7
    assert coarse.conf.get(ADVISORY_PARTITION_SIZE_KEY) == str(16 << 20)


def test_scaling_preserves_finer_partition_settings(coarse):
    coarse.conf.set("spark.sql.shuffle.partitions", 5000)
    coarse.conf.set(ADVISORY_PARTITION_SIZE_KEY, "8m")
    original_conf = coarse.conf.getAll
    session.scale_shuffle_partitions(coarse, 1 << 30)
    assert coarse.conf.getAll == original_conf


@pytest.mark.parametrize("job", AGGREGATION_JOBS)
def test_sample_partition_count_scales_with_stored_size(
    coarse, awkward_dir, monkeypatch, job
):
    _, n_bytes = Run(coarse, awkward_dir).landed.usage("sensor_samples")
    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", n_bytes // 3)
    coarse.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    original_merge = time_weighting.merge_by_hour
    partition_counts = []

    def spy(*args):
        partition_counts.append(original_merge(*args).rdd.getNumPartitions())
        return original_merge(*args)

    monkeypatch.setattr(time_weighting, "merge_by_hour", spy)
    JOBS[job](coarse, awkward_dir)
    assert min(partition_counts) > 1


def test_bucket_count_scales_with_price_history_size(coarse, tmp_path):
    noise_columns = (f"noise AS {name}" for name in ("element_code", "plant_name"))
    data_dir = write_large_table(
        coarse, tmp_path, "price_history", "id AS portfolio_id", *noise_columns
    )
    keys_df, _ = PriceStream(Run(coarse, data_dir)).history.lookups()
    assert keys_df.selectExpr("input_file_name()").distinct().count() > 8


def test_large_sheet_delivery_is_written_by_multiple_tasks(coarse, tmp_path):
    data_dir = write_large_table(
        coarse, tmp_path, "sheet_snapshots", "id AS snapshot_id", "noise AS sheet_name"
    )
    input_dir = ClaimPlanStream(Run(coarse, data_dir))._write_deliveries(
        "sheet_snapshots", 3
    )
    assert len(input_dir.find("delivery=*")) == 3
    assert (
        max((input_dir / name).usage()[1] for name in input_dir.find("*/*.parquet"))
        < 6 << 20
    )


def test_large_timestamp_batch_is_written_to_multiple_files(coarse, tmp_path):
    columns = "id AS sample_id", "noise AS tag", "at AS ts", "at AS received_at"
    stream = SessionStream(
        Run(coarse, write_large_table(coarse, tmp_path, "sensor_samples", *columns))
    )
    assert stream.replay().count() == 3000
    assert len(stream.instants.read_label("batch_0").inputFiles()) > 1
