"""Test that tasks buffer few copies of their rows and that row-expanding stages have enough parallelism."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, samples
from tests.compare import assert_matches_sql, collect_sorted_tuples
from wattledger import plain_sql, session
from wattledger.jobs import JOBS
from wattledger.operators.telemetry import grid, time_weighting
from wattledger.plans import telemetry
from wattledger.run import Run
from wattledger.sources import historian

AGGREGATION_JOBS = [
    "telemetry_monthly",
    "time_weighted_linear",
    "summary_audit",
    "outage_telemetry",
    "telemetry_rollup",
    "time_weighted_summary",
    "turbine_wide",
    "vibration_anomalies",
]


def capture_return_values(monkeypatch, module, name):
    """Patch function `name` in `module` and return a list that collects its return values."""
    original_func, results = getattr(module, name), []

    def spy(*args, **kwargs):
        results.append(original_func(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def get_plan_stages(df, capsys):
    """Return the physical plan text split at shuffle boundaries, with the final stage first."""
    df.explain()
    return re.sub(r"#\d+L?", "", capsys.readouterr().out).split("Exchange ")


@pytest.mark.parametrize("job", AGGREGATION_JOBS)
def test_aggregation_stage_buffers_samples_once(
    spark, awkward_dir, monkeypatch, capsys, job
):
    bucket_sum_dfs = capture_return_values(monkeypatch, time_weighting, "bucket_sums")
    JOBS[job](spark, awkward_dir)
    stage = get_plan_stages(bucket_sum_dfs[0], capsys)[0]
    assert stage.count("Sort [") == 1
    assert set(re.findall(r"HashAggregate\(keys=\[(.*?)\]", stage)) == {
        "hour, tag, bucket"
    }


def test_decode_parallelism_scales_with_response_size(spark, awkward_dir, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    _, n_bytes = Run(spark, awkward_dir).landed.usage("summary_responses")
    monkeypatch.setattr(telemetry, "_RESPONSE_BYTES_PER_TASK", n_bytes // (3 * n_cores))
    entry_dfs = capture_return_values(monkeypatch, historian, "summary_entries")
    audit_df = telemetry.summary_audit(spark, awkward_dir)
    assert entry_dfs[0].rdd.getNumPartitions() >= 3 * n_cores
    assert_matches_sql(
        audit_df, plain_sql.build_statement("summary_audit"), awkward_dir
    )


def test_gap_fill_parallelism_scales_with_table_size(spark, capsys):
    isolated_spark = session.configure(spark.newSession())
    sparse_df = make_df(
        isolated_spark, "sensor_samples", samples("t", (0, 1), (3 * 86400, 2))
    )

    def get_partition_count(stored_bytes):
        session.scale_shuffle_partitions(isolated_spark, stored_bytes)
        plan = "".join(
            get_plan_stages(grid.roll_up(time_weighting.summarize(sparse_df)), capsys)
        )
        return int(re.search(r"hashpartitioning\(tag, stretch, (\d+)\)", plan)[1])

    baseline_count = get_partition_count(100 << 20)
    assert get_partition_count(1000 << 20) == 10 * baseline_count


@pytest.mark.parametrize("job", ["turbine_wide", "vibration_anomalies"])
def test_signals_are_pivoted_only_in_final_stage(
    spark, awkward_dir, monkeypatch, capsys, job
):
    wide_dfs = capture_return_values(monkeypatch, grid, "by_turbine")
    JOBS[job](spark, awkward_dir)
    final_stage, *earlier_stages = get_plan_stages(wide_dfs[0], capsys)
    assert "keys=[turbine, bucket_start]" in final_stage
    assert "keys=[turbine, bucket_start]" not in "".join(earlier_stages)


@pytest.mark.parametrize("hours_apart", [12, 48])
def test_sparse_sensors_are_partitioned_by_bucket_count(
    spark, monkeypatch, hours_apart
):
    isolated_spark = session.configure(spark.newSession())
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 2)
    n_tags, n_hours = 200, 2400
    sparse_df = isolated_spark.range(n_tags * (n_hours // hours_apart + 1)).selectExpr(
        "id AS sample_id",
        f"'GP.T' || (id % {n_tags}) || '.power' AS tag",
        f"timestamp_seconds(id DIV {n_tags} * {hours_apart * 3600}) AS ts",
        f"double(id % {n_tags}) AS reading",
    )
    outage_df = isolated_spark.sql(
        """SELECT 1L AS portfolio_id, 'c' AS claim_id, 'GP' AS global_plant_code,
        'T7' AS unit_number, timestamp_seconds(1) AS started_at, timestamp(NULL) AS ended_at"""
    )
    bucket_dfs = capture_return_values(monkeypatch, grid, "summarize")
    summary_df = grid.summarize_during_outages(outage_df, sparse_df)
    partition_sizes = [
        n for _, n in bucket_dfs[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == n_tags * n_hours * 6 and max(partition_sizes) < 500_000
    )
    assert collect_sorted_tuples(summary_df) == [
        (1, "c", "GP.T7.power", n_hours * 6 - 1, 7, 7, 7)
    ]
