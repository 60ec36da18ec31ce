"""Model each turbine's baseline vibration from load and rotor speed, and detect anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs
from wattledger.operators.keyed import match
from wattledger.session import checkpoint

MIN_TRAINING_ROWS = 30
# Flag a period for inspection when it exceeds the baseline by this many standard deviations.
ALARM_THRESHOLD = 4.0
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# Lower bound on the spread, so a near-constant sensor does not trigger false alarms.
_MIN_SPREAD = 0.001
# Power and rotor speed are correlated; this keeps the fit stable when they are exactly collinear.
_RIDGE_FACTOR = 1.001

_FITTED_VIBRATION = "(base + per_power * power + per_speed * rotor_speed)"


def score_periods(df: DataFrame) -> DataFrame:
    """Add `expected_vibration`, `score`, `needs_inspection` and `has_own_fit` to every row.

    The baseline is a linear regression on `power` and `rotor_speed`, fitted per turbine from its
    covariances. A turbine with too few training rows falls back to the fleet-wide model. The score
    is a robust z-score based on the median and interquartile range of the residuals, so anomalies
    do not inflate the threshold. `df` is scanned three times.
    """
    # Each row trains both its turbine's model and the fleet-wide model, whose key is null.
    training_df = df.selectExpr("*", "explode(array(turbine, NULL)) AS model")
    models_df = checkpoint(_fit_linear_models(training_df))
    model_stats_df = checkpoint(
        _with_models(df, models_df)
        .selectExpr(
            *df.columns, "inline(IF(_own IS NULL, array(_fleet), array(_own, _fleet)))"
        )
        .groupBy(models_df.columns)
        .agg(
            *exprs(
                f"percentile_approx(vibration - {_FITTED_VIBRATION}, array(.25, .5, .75)) AS quartiles"
            )
        )
    )
    robust_stddev = (
        f"greatest((quartiles[2] - quartiles[0]) / {_IQR_PER_SIGMA}D, {_MIN_SPREAD}D)"
    )
    return (
        _with_models(df, model_stats_df)
        .selectExpr(*df.columns, "inline(array(coalesce(_own, _fleet)))")
        .selectExpr("*", f"{_FITTED_VIBRATION} + quartiles[1] AS expected_vibration")
        .selectExpr("*", f"(vibration - expected_vibration) / {robust_stddev} AS score")
        .selectExpr(
            *df.columns,
            "expected_vibration",
            "score",
            f"score > {ALARM_THRESHOLD}D AS needs_inspection",
            "model IS NOT NULL AS has_own_fit",
        )
    )


def _with_models(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add the structs `_own` (the turbine's model, if any) and `_fleet` (the fleet-wide model).

    The fleet model is attached as a scalar subquery, because joining on its key would shuffle all
    rows to a single task.
    """
    turbine_models_df = models_df.selectExpr("model AS turbine", "struct(*) AS _own")
    fleet_model = models_df.filter("model IS NULL").selectExpr("struct(*)").scalar()
    return match(df, turbine_models_df, ["turbine"], "left").withColumn(
        "_fleet", fleet_model
    )


def _fit_linear_models(training_df: DataFrame) -> DataFrame:
    moments_df = training_df.groupBy("model").agg(
        *exprs(
            "count(*) AS rows",
            "avg(power) AS power",
            "avg(rotor_speed) AS speed",
            "avg(vibration) AS vibration",
            f"var_pop(power) * {_RIDGE_FACTOR}D + 1e-9 AS power_power",
            f"var_pop(rotor_speed) * {_RIDGE_FACTOR}D + 1e-9 AS speed_speed",
            "covar_pop(power, rotor_speed) AS power_speed",
            "covar_pop(power, vibration) AS power_vibration",
            "covar_pop(rotor_speed, vibration) AS speed_vibration",
        )
    )
    determinant = "(power_power * speed_speed - power_speed * power_speed)"
    power_coef = f"(power_vibration * speed_speed - speed_vibration * power_speed) / {determinant}"
    speed_coef = f"(speed_vibration * power_power - power_vibration * power_speed) / {determinant}"
    return (
        moments_df.filter(f"rows >= {MIN_TRAINING_ROWS} OR model IS NULL")
        .selectExpr("*", f"{power_coef} AS per_power", f"{speed_coef} AS per_speed")
        .selectExpr(
            "model",
            "per_power",
            "per_speed",
            "vibration - per_power * power - per_speed * speed AS base",
        )
    )
