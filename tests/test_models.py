from random import Random

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_rows_equal, run_sql_file, collect_sorted_tuples
from wattledger.models import power_curve, repair_cost, vibration
from wattledger.plans import estimates

OUTAGES_SCHEMA = """claim_id string, technology string, downtime_hours double, root_cause string,
    repair_cost double"""


def test_power_curve_beats_mean_baseline_on_holdout(spark, fleet_dir):
    predictions = estimates.power_curve_model(spark, fleet_dir).toArrow().to_pandas()
    holdout = predictions[predictions.held_out]
    baseline = holdout.turbine.map(
        predictions[~predictions.held_out].groupby("turbine").power.mean()
    )
    mae = (holdout.expected_power - holdout.power).abs().mean()
    assert mae <= 0.35 * (baseline - holdout.power).abs().mean()
    for _, turbine_rows in predictions.sort_values("wind_speed").groupby("turbine"):
        assert turbine_rows.expected_power.is_monotonic_increasing


def test_power_curve_scores_turbines_with_enough_training_data(spark, awkward_dir):
    expected = [
        (
            row["turbine"],
            row["bucket_start"],
            row["power"],
            row["bucket_start"].hour % 4 == 0,
        )
        for row in run_sql_file("turbine_wide", awkward_dir)
        if row["wind_speed"] is not None and row["power"] is not None
    ]
    scored_df = estimates.power_curve_model(spark, awkward_dir).where(
        "NOT isnan(expected_power)"
    )
    assert_rows_equal(
        collect_sorted_tuples(
            scored_df, "turbine", "bucket_start", "power", "held_out"
        ),
        expected,
    )


def test_power_curve_flattens_decreasing_segment_to_weighted_mean(spark):
    schema = "turbine string, wind_speed double, power double"
    train_rows = [("a", 4, 100)] * 10 + [("a", 6, 500)] * 30 + [("a", 8, 100)] * 10
    curves = power_curve.fit_curves(
        make_df(spark, schema, train_rows + [("b", 5, 1)] * 29)
    )
    test_rows = [
        (turbine, wind_speed, 0) for turbine in "ab" for wind_speed in (-3, 5, 7, 900)
    ]
    scored_df = power_curve.with_expected_power(
        make_df(spark, schema, test_rows), curves
    )
    assert collect_sorted_tuples(
        scored_df, "turbine", "int(wind_speed)", "expected_power"
    ) == [
        ("a", -3, 100),
        ("a", 5, 250),
        ("a", 7, 400),
        ("a", 900, 400),
    ]


def test_flags_only_vibration_unexplained_by_load(spark):
    rng = Random(4)
    rows = [("still", n, 0.0, 0.0, 3.0) for n in range(40)]
    for n in range(300):
        power = rng.uniform(0, 3000)
        speed = rng.uniform(5, 15)
        residual = rng.uniform(-0.5, 0.5) + (5 if n in (17, 200) else 0)
        rows.append(("busy", n, power, speed, power / 100 + speed + residual))
    schema = "turbine string, n int, power double, rotor_speed double, vibration double"
    expected_anomalies = [("busy", 17), ("busy", 200)]
    scored_df = vibration.score_periods(make_df(spark, schema, rows))
    assert scored_df.where("NOT isnan(score)").count() == len(rows)
    assert (
        collect_sorted_tuples(scored_df.where("needs_inspection"), "turbine", "n")
        == expected_anomalies
    )


def test_turbine_with_few_periods_falls_back_to_fleet_model(spark):
    rows = [("old", n, 10.0 * n, 8.0, n / 10 + n % 3 / 10) for n in range(300)]
    rows += [
        ("new", n, 500.0 * n, 8.0, 5.0 * n + (9 if n == 3 else 0)) for n in range(5)
    ]
    schema = "turbine string, n int, power double, rotor_speed double, vibration double"
    scored_df = vibration.score_periods(make_df(spark, schema, rows)).where(
        "NOT has_own_fit"
    )
    actual = collect_sorted_tuples(scored_df, "turbine", "n", "needs_inspection")
    assert actual == [("new", n, n == 3) for n in range(5)]


def test_vibration_scoring_avoids_partition_skew(spark, conf, monkeypatch):
    conf(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    original_match, joined_dfs = vibration.match, []

    def spy_match(*args):
        joined_dfs.append(original_match(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(vibration, "match", spy_match)
    periods = spark.range(8000).selectExpr(
        "IF(id < 4000, 'old' || (id % 100), 'new' || (id % 800)) AS turbine",
        "double(id) AS power",
        "8D AS rotor_speed",
        "id / 100 + id % 3 / 10 AS vibration",
    )
    scored_df = vibration.score_periods(periods)
    assert collect_sorted_tuples(scored_df.groupBy("has_own_fit").count()) == [
        (False, 4000),
        (True, 4000),
    ]
    for df in (*joined_dfs, scored_df):
        partition_sizes = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(n for _, n in partition_sizes.collect()) < 2000


def test_fleet_vibration_anomaly_rate_is_low(spark, fleet_dir):
    scored_df = estimates.vibration_anomalies(spark, fleet_dir)
    assert 0 < scored_df.selectExpr("avg(int(needs_inspection))").first()[0] < 0.05


def test_repair_cost_beats_mean_baseline_on_test_split(spark, fleet_dir):
    predictions = estimates.repair_cost_model(spark, fleet_dir).toArrow().to_pandas()
    assert len(predictions) == len(run_sql_file("outage_table", fleet_dir))
    assert np.isfinite(np.log(predictions.predicted_cost)).all()

    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    model_error = np.log(test.predicted_cost / test.repair_cost)
    baseline_error = np.log(train.repair_cost).mean() - np.log(test.repair_cost)
    assert np.linalg.norm(model_error) <= 0.8 * np.linalg.norm(baseline_error)


def test_repair_cost_fits_on_train_split_only_and_handles_edge_cases(spark):
    rows = [(f"{n}1", "Wind", 9.0, "blade cracked", 1e5) for n in range(20)]
    rows += [(f"{n}2", "Wind", 9.0, "fuse blown", 1e2) for n in range(20)]
    rows += [("5", "Wind", 9.0, "fuse blown", 1e9), ("6", None, None, None, None)]
    rows += [("7", "Tidal", 1e300, "要点検", 0.0), ("8", "", -5.0, "", -1.0)]
    outages = repair_cost.with_data_split(make_df(spark, OUTAGES_SCHEMA, rows))
    scored_df = repair_cost.with_predicted_cost(outages, ["claim_id", "data_split"])
    actual = {
        claim_id: (split, cost)
        for claim_id, split, cost in collect_sorted_tuples(scored_df)
    }

    assert actual["01"] == ("train", pytest.approx(1e5, rel=0.05))
    assert (
        actual["5"]
        == ("test", actual["02"][1])
        == ("test", pytest.approx(1e2, rel=0.05))
    )
    assert all(
        actual[key][0] == "unlabelled" and 99 < actual[key][1] < 100_001
        for key in "678"
    )


def test_repair_cost_keeps_technology_feature_with_large_vocabulary(spark):
    root_cause = " ".join(f"word{n}" for n in range(2100))
    rows = [(f"{n}1", "Hydro", 9.0, root_cause, 1e6) for n in range(10)]
    rows += [(f"{n}2", "Solar", 9.0, root_cause, 1e2) for n in range(10)]
    outages = repair_cost.with_data_split(make_df(spark, OUTAGES_SCHEMA, rows))
    actual = dict(
        collect_sorted_tuples(repair_cost.with_predicted_cost(outages, ["technology"]))
    )
    assert actual == pytest.approx({"Hydro": 1e6, "Solar": 1e2}, rel=0.05)


def test_repair_cost_with_no_training_data(spark):
    outages = repair_cost.with_data_split(
        make_df(spark, OUTAGES_SCHEMA, [("1", "Wind", 1.0, "x", None)])
    )
    assert collect_sorted_tuples(
        repair_cost.with_predicted_cost(outages, ["claim_id"])
    ) == [("1", 1.0)]
