"""Fit per-turbine power curves (power as a function of wind speed) using the method of bins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.sql import exprs
from wattledger.operators.keyed import match

MIN_TRAINING_ROWS = 30
BIN_WIDTH = 0.5
# Higher wind speeds are clamped to the last bin, which limits a curve to 61 points.
MAX_WIND_SPEED = 30


def fit_curves(training_df: DataFrame) -> DataFrame:
    """Fit one curve per turbine with enough training rows, as the arrays `winds` and `powers`.

    Each bin is represented by its median, which is robust to stops and curtailment. The points are
    then made non-decreasing by weighted isotonic regression, using the max-min formula: the fit at
    point i is the maximum over start <= i of the minimum over stop >= i of the weighted mean of
    the points from start to stop.
    """
    wind_bin = f"floor(least(greatest(wind_speed, 0), {MAX_WIND_SPEED}) / {BIN_WIDTH}D)"

    def cumulative_sum_expr(term: str) -> str:
        return f"""aggregate(points, array(0D),
            (totals, point) -> array_append(totals, element_at(totals, -1) + {term}))"""

    segment_mean = (
        "(energy[stop + 1] - energy[start]) / (weight[stop + 1] - weight[start])"
    )
    return (
        training_df.groupBy("turbine", *exprs(f"{wind_bin} AS wind_bin"))
        .agg(
            *exprs(
                "percentile_approx(wind_speed, 0.5) AS wind",
                "percentile_approx(power, 0.5) AS power",
                "count(*) AS rows",
            )
        )
        .groupBy("turbine")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(wind, power, rows))) AS points",
                "sum(rows) AS rows",
            )
        )
        .filter(f"rows >= {MIN_TRAINING_ROWS}")
        .selectExpr(
            "turbine",
            "points.wind AS winds",
            f"{cumulative_sum_expr('point.power * point.rows')} AS energy",
            f"{cumulative_sum_expr('point.rows')} AS weight",
        )
        .selectExpr(
            "turbine",
            "winds",
            f"""transform(winds, (wind, i) -> array_max(transform(sequence(0, i), start ->
                array_min(transform(sequence(i, size(winds) - 1), stop -> {segment_mean}))
            ))) AS powers""",
        )
    )


def with_expected_power(df: DataFrame, curves_df: DataFrame) -> DataFrame:
    """Add `expected_power` by linear interpolation, clamped to the curve's endpoints.

    Rows for turbines without a curve are dropped.
    """
    fraction = "(wind_speed - winds[above - 1]) / (winds[above] - winds[above - 1])"
    interpolated_power = (
        f"powers[above - 1] + (powers[above] - powers[above - 1]) * ({fraction})"
    )
    return (
        match(df, curves_df, ["turbine"])
        .selectExpr("*", "size(filter(winds, wind -> wind <= wind_speed)) AS above")
        .selectExpr(
            *df.columns,
            f"""CASE above
                WHEN 0 THEN powers[0]
                WHEN size(winds) THEN powers[above - 1]
                ELSE least({interpolated_power}, powers[above])
            END AS expected_power""",
        )
    )
