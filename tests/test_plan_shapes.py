"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.builders import write_landed_tables, samples
from tests.compare import assert_matches_sql, collect_sorted_tuples
from wattledger import plain_sql
from wattledger.jobs import JOBS
from wattledger.operators import keyed
from wattledger.operators.keyed import match
from wattledger.operators.telemetry import time_weighting
from wattledger.plans import telemetry
from wattledger.run import Run
from wattledger.streaming.telemetry import SessionStream


@pytest.fixture
def plan_of(capsys, conf):
    """Return a function that gets a physical plan as text (the final AQE plan if `execute`)."""
    conf({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df, execute=False):
        if execute:
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "claim_cell_changes",
        "subtask_rows",
        "missing_subtasks",
        "outage_field_quality",
        "outage_telemetry",
        "extraction_coverage",
        "summary_gaps",
    ],
)
def test_jobs_use_equi_joins_and_only_size_checked_broadcasts(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(JOBS[job](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"Filter .*(from_json|regexp_extract)", plan)
    for broadcast in re.findall(r"BroadcastExchange.*\n(?:.*Filter.*\n)?(.*)", plan):
        assert "Scan ExistingRDD[snapshot_id" in broadcast


def test_claim_versions_are_partially_deduplicated_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(JOBS["eligible_claims"](spark, awkward_dir))
    assert re.search(
        r"hashpartitioning\(portfolio_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("from_json") == 1
    assert "root_cause" not in plan


def test_sheet_scan_pushes_down_filter_and_prunes_fields(spark, awkward_dir, plan_of):
    (scan,) = re.findall(
        r"FileScan.*", plan_of(JOBS["claim_names"](spark, awkward_dir))
    )
    assert "EqualTo(sheet_name,Claim Tracker)" in scan
    assert "display_value" in scan and "hyperlink" not in scan


@pytest.mark.parametrize("job", ["claim_names"])
def test_sheet_bodies_are_not_shuffled(spark, awkward_dir, plan_of, job):
    assert "partitioning" not in plan_of(JOBS[job](spark, awkward_dir))


@pytest.mark.parametrize("job", ["claim_names", "claim_sync"])
def test_keys_over_broadcast_limit_use_shuffle_join(
    spark, awkward_dir, monkeypatch, plan_of, job
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEY_BYTES", 0)
    result_df = JOBS[job](spark, awkward_dir)
    assert "Broadcast" not in plan_of(result_df)
    assert_matches_sql(result_df, plain_sql.build_statement(job), awkward_dir)


def test_samples_are_scanned_once_and_aggregated_before_tag_shuffle(
    spark, tmp_path, plan_of
):
    data_dir = write_landed_tables(
        tmp_path, sensor_samples=samples("t", (0, 1), (4000, 2))
    )
    plan = plan_of(JOBS["time_weighted_summary"](spark, data_dir), execute=True)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffle_keys == ["tag", "hour, tag", "(zero - 1), hex(zero)"]
    assert plan.count("FileScan") == 1
    assert re.search(r"Exchange hashpartitioning\(tag.*\n.*HashAggregate", plan)


def test_partition_skewed_by_duplicates_is_split(spark, conf, plan_of):
    conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    duplicates_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id % 1000 AS sample_id",
        "string(id < 0) AS tag",
        "timestamp_seconds(IF(id = 0, 60, 0)) AS ts",
        "double(id % 1000) AS reading",
    )
    summary_df = time_weighting.summarize(duplicates_df)
    assert "skew=true" in plan_of(summary_df, execute=True)
    assert collect_sorted_tuples(summary_df, "avg_reading", "covered_seconds") == [
        (999, 60)
    ]


def test_month_filter_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    raw_df = Run(spark, awkward_dir).landed.table("sensor_samples")
    plan = plan_of(time_weighting.summarize(raw_df, months=[(2024, 8)]))
    assert re.search(
        r"GreaterThanOrEqual\(ts,2024-0[78].*LessThan\(ts,2024-0[89]", plan
    )


def test_skew_join_applies_when_other_side_is_grouped_by_join_key(spark, conf, plan_of):
    conf(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    key_expr = "nullif(IF(id % 2 = 0, 0, id % 97), 1) AS key"
    facts_df = spark.range(0, 200_000, 1, 8).selectExpr(key_expr, "id")
    joined_df = match(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert "skew=true" in plan_of(joined_df.selectExpr("sum(id + count)"), execute=True)


def test_micro_batches_run_with_aqe_enabled(spark, tmp_path, settings):
    aqe_flags = []

    class SpyStream(SessionStream):
        def apply(self, batch, label):
            aqe_flags.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    input_dir = write_landed_tables(
        tmp_path / "inbox", sensor_samples=samples("t", (0, 1))
    )
    SpyStream(Run(spark, input_dir, settings)).start(input_dir).awaitTermination()
    assert aqe_flags == ["true"]


def test_monthly_result_is_unchanged_when_tags_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(telemetry, "MAX_BROADCAST_TAG_BYTES", 0)
    monthly_df = telemetry.telemetry_monthly(spark, awkward_dir)
    assert_matches_sql(
        monthly_df, plain_sql.build_statement("telemetry_monthly"), awkward_dir
    )
