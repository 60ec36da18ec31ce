"""Jobs that fit a model and return its predictions alongside the observed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.models import power_curve, repair_cost, vibration
from wattledger.operators.claims.outages import CLAIM_KEY
from wattledger.operators.telemetry import grid
from wattledger.plans import claim_inputs
from wattledger.run import Run
from wattledger.session import checkpoint
from wattledger.settings import DEFAULTS, Settings

# Buckets in these UTC hours are held out of power curve training and used to evaluate its error.
HOLDOUT_HOURS = (0, 4, 8, 12, 16, 20)


def power_curve_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each turbine's expected power from the wind speed in each bucket.

    For a stopped or curtailed turbine, `expected_power` minus `power` is the lost output.
    """
    dataset = _get_complete_rows(
        Run(spark, data_dir, settings), ("wind_speed", "power")
    ).selectExpr("*", f"hour(bucket_start) IN {HOLDOUT_HOURS} AS held_out")
    return power_curve.with_expected_power(
        dataset, power_curve.fit_curves(dataset.filter("NOT held_out"))
    )


def vibration_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each bucket's vibration against the baseline for the turbine's load and rotor speed."""
    signals = ("power", "rotor_speed", "vibration")
    return vibration.score_periods(
        _get_complete_rows(Run(spark, data_dir, settings), signals)
    )


def repair_cost_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict a repair cost for every outage, so those with no recorded cost are not overlooked."""
    outages = claim_inputs.current_outages(Run(spark, data_dir, settings))
    return repair_cost.with_predicted_cost(
        repair_cost.with_data_split(outages),
        keep=[*CLAIM_KEY, "data_split", "repair_cost"],
    )


def _get_complete_rows(run: Run, signals: tuple[str, ...]) -> DataFrame:
    """Return the turbine buckets with all `signals`, checkpointed for both fitting and scoring."""
    pivoted = grid.by_turbine(run.landed.table("sensor_samples"), signals)
    return checkpoint(
        pivoted.filter(f"signal_count = {len(signals)}").drop("signal_count")
    )
