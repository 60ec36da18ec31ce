"""Jobs that analyze the raw sensor samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.telemetry import feed, grid, stops, time_weighting
from wattledger.plans import claim_inputs
from wattledger.run import Run
from wattledger.settings import DEFAULTS, Settings


def time_weighted_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each tag's 10-minute time-weighted average, min and max using step interpolation."""
    samples = _read_samples(spark, data_dir, settings)
    max_gap = settings.telemetry.max_gap_seconds
    return time_weighting.summarize(samples, max_gap=max_gap)


def time_weighted_linear(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 10-minute summaries using linear interpolation, for smoothly varying signals."""
    samples = _read_samples(spark, data_dir, settings)
    max_gap = settings.telemetry.max_gap_seconds
    return time_weighting.summarize(samples, linear=True, max_gap=max_gap)


def telemetry_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up the time-weighted summaries by hour, day and month."""
    return grid.roll_up(time_weighted_summary(spark, data_dir, settings))


def turbine_wide(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot each turbine's nine signals into columns on the 10-minute grid."""
    return grid.by_turbine(_read_samples(spark, data_dir, settings))


def outage_telemetry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize turbine sensor readings during each reported outage, as evidence for the claim."""
    run = Run(spark, data_dir, settings)
    outages = claim_inputs.current_outages(run)
    return grid.summarize_during_outages(outages, run.landed.table("sensor_samples"))


def turbine_stops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods when turbines were stopped despite wind, and measure the unreported downtime."""
    run = Run(spark, data_dir, settings)
    stopped_buckets = stops.find_stopped_buckets(
        run.landed.table("sensor_samples"), settings.telemetry
    )
    return stops.reconcile_stops_with_outages(
        stopped_buckets, claim_inputs.current_outages(run)
    )


def sample_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report duplicate, corrected, bad, out-of-order and late samples and max gap per sensor."""
    return feed.feed_quality(_read_samples(spark, data_dir, settings))


def reading_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly percentiles per sensor, for setting alarm limits and detecting drift."""
    return feed.compute_monthly_percentiles(_read_samples(spark, data_dir, settings))


def active_tag_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate counts of active sensors and populated buckets per day and month."""
    return feed.estimate_active_tags(_read_samples(spark, data_dir, settings))


def _read_samples(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return Run(spark, data_dir, settings).landed.table("sensor_samples")
