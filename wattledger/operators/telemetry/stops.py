"""Detect turbine stops under sufficient wind, and the stop time not covered by any outage record.

Stops and outages are never joined. Their start and end events form one timeline per turbine, where
running sums give the state at each timestamp, so the cost is a sort rather than a cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.dates import BUCKET_MICROS, HOUR_MICROS, MICROS_PER_SECOND
from wattledger.functions.numbers import floor_to
from wattledger.functions.sql import exprs, literal
from wattledger.operators.ordered import with_running_sums
from wattledger.operators.telemetry.grid import by_turbine
from wattledger.session import checkpoint
from wattledger.settings import TelemetryRules


def find_stopped_buckets(samples: DataFrame, rules: TelemetryRules) -> DataFrame:
    """Return the turbine buckets where the rotor was stopped with wind at or above cut-in speed."""
    return by_turbine(samples, ("rotor_speed", "wind_speed")).filter(
        f"""rotor_speed < {literal(rules.stopped_below_rpm)}
        AND wind_speed >= {literal(rules.cut_in_wind_speed)}"""
    )


def reconcile_stops_with_outages(
    stopped_buckets: DataFrame, outages: DataFrame
) -> DataFrame:
    """Merge consecutive stopped buckets into stops, with `outage_count` and `unreported_seconds`.

    An outage with no end time is treated as ongoing. Outages with no turbine or start time, or with
    a non-positive duration, are ignored. Time covered by overlapping outages is counted once.
    """
    timeline = with_running_sums(
        checkpoint(_build_change_events(stopped_buckets, outages)),
        ["turbine"],
        "at",
        floor_to("at", HOUR_MICROS),
        stop_no="greatest(halts, 0)",
        n_stopped="halts",
        n_open="opened - closed",
    )
    is_unreported = "n_stopped = 1 AND n_open = 0"
    was_unreported = "n_stopped - halts = 1 AND n_open - opened + closed = 0"
    # Sum the unreported intervals' ends minus their starts. Decimals are safe to add in any order.
    micros = (
        f"sum(CAST(at AS decimal(20)) * (int({was_unreported}) - int({is_unreported})))"
    )
    return (
        timeline.filter("n_stopped = 1 OR halts = -1")
        .groupBy("turbine", "stop_no")
        .agg(
            *exprs(
                "timestamp_micros(min(at)) AS stop_start",
                "timestamp_micros(max(at)) AS stop_end",
                "sum(CASE halts WHEN 1 THEN n_open WHEN 0 THEN opened END) AS outage_count",
                f"double({micros}) / {MICROS_PER_SECOND} AS unreported_seconds",
            )
        )
        .drop("stop_no")
    )


def _build_change_events(stopped_buckets: DataFrame, outages: DataFrame) -> DataFrame:
    """Aggregate state changes per turbine and timestamp.

    `halts` is 1 for a stop and -1 for a restart; `opened` and `closed` count outage starts and ends.
    """
    start = "unix_micros(started_at)"
    end = "unix_micros(ended_at)"
    valid_outages = outages.filter(
        "started_at IS NOT NULL AND nvl(ended_at > started_at, true)"
    )
    bucket = "unix_micros(bucket_start)"
    events = stopped_buckets.selectExpr(
        "turbine",
        f"""stack(2, {bucket}, 1, 0, 0, {bucket} + {BUCKET_MICROS}, -1, 0, 0)
            AS (at, halts, opened, closed)""",
    ).union(
        valid_outages.selectExpr(
            "concat(global_plant_code, '.', unit_number)",
            f"stack(2, {start}, 0, 1, 0, {end}, 0, 0, 1)",
        )
    )
    sums = (f"sum({name}) AS {name}" for name in ("halts", "opened", "closed"))
    return events.dropna().groupBy("turbine", "at").agg(*exprs(*sums))
