"""Telemetry extraction jobs: resolve the listed tags and store summaries partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.dates import month_partition_columns
from wattledger.functions.labels import format_percentage
from wattledger.operators.telemetry import landed, tags, time_weighting
from wattledger.operators.telemetry.neighbours import select_samples_for_months
from wattledger.operators.telemetry.time_weighting import STAT_COLUMNS
from wattledger.run import Run
from wattledger.session import run_in_parallel
from wattledger.settings import DEFAULTS, Settings
from wattledger.sinks.tables import MonthlyTable
from wattledger.sources import historian
from wattledger.sources.files import read_tag_lists

# About a million tags.
MAX_BROADCAST_TAG_BYTES = 32 * 1024 * 1024
# Decoded responses take about 90x their stored size when a task sorts them. Spark would coalesce
# partitions by compressed size, which is a poor estimate of that memory use.
_RESPONSE_BYTES_PER_TASK = 1 << 20


def tag_web_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the historian point id of each listed tag, and warn about unresolved tags."""
    run = Run(spark, data_dir, settings)
    return _store_web_ids(run, _read_listed_tags(run))


def summary_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the requests for the configured months, one per day and chunk of resolved tags."""
    return tags.build_daily_requests(
        web_ids(Run(spark, data_dir, settings)), settings.telemetry
    )


def tag_lookup_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the lookup requests for the listed tags, showing which still have unresolved tags."""
    return tags.build_lookup_requests(
        web_ids(Run(spark, data_dir, settings)), settings.telemetry
    )


def summary_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten the historian's summary responses to one row per tag, time, summary type and value."""
    return historian.filter_valid_entries(
        _entries(Run(spark, data_dir, settings))
    ).select(
        "response_id",
        "tag",
        "item_no",
        "bucket_start",
        "summary_type",
        "figure",
        "repeated",
    )


def summary_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the responses, tags and entries that yielded no value, so none is silently dropped."""
    run = Run(spark, data_dir, settings)
    return _quarantine_entries(run, _entries(run))


def telemetry_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the resolved tags' raw samples, and store the configured months.

    Each month partition that receives rows is fully overwritten. The others are left unchanged.
    """
    return extract_months(Run(spark, data_dir, settings))


def telemetry_monthly_landed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store monthly data like `telemetry_monthly`, using the historian's precomputed summaries."""
    run = Run(spark, data_dir, settings)
    tag_ids, entries = run.together(
        _store_tags, lambda run: run.store("summary_entries", _entries(run))
    )
    valid_entries = historian.filter_valid_entries(entries)
    monthly_stats = landed.build_monthly_stats(
        valid_entries, tag_ids, settings.telemetry.months
    )
    stored, _ = run_in_parallel(
        spark,
        lambda: _store_months(run, "telemetry_monthly_landed", monthly_stats),
        lambda: _quarantine_entries(run, entries),
    )
    return stored


def extraction_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report coverage of the landed extraction: resolved tags, rows per month and rows per tag."""
    run = Run(spark, data_dir, settings)
    return landed.summarize_coverage(
        _read_landed_aggregates(run), web_ids(run), settings.telemetry.months
    )


def summary_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the time ranges where a tag has no landed average, so they can be requested again."""
    run = Run(spark, data_dir, settings)
    return landed.find_missing_ranges(
        _read_landed_aggregates(run), web_ids(run), settings.telemetry.months
    )


def summary_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the historian's summaries with those recomputed from the raw samples, per tag."""
    run = Run(spark, data_dir, settings)
    recomputed = time_weighting.summarize(run.landed.table("sensor_samples"))
    return landed.audit_landed_stats(_read_landed_aggregates(run), recomputed)


def load_tag_lists(
    spark: SparkSession, list_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the distinct tags of a folder of CSV lists, and warn of those listed more than once."""
    run = Run(spark, list_dir, settings)
    stored = run.store(
        "tag_list",
        tags.count_listings(read_tag_lists(spark, list_dir)),
        repeated_tags="count_if(line_count > 1)",
    )
    run.warn("tag_list", "repeated_tags", "tags are listed more than once")
    return stored


def backfill_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reprocess the configured months for all tags, to pick up late and corrected samples.

    Returns the full stored table, with `reloaded` true for the months that this run overwrote.
    """
    run = Run(spark, data_dir, settings)
    samples = run.landed.table("sensor_samples")
    months = settings.telemetry.months
    max_gap = settings.telemetry.max_gap_seconds
    return overwrite_month_partitions(
        run, time_weighting.summarize(samples, months=months, max_gap=max_gap)
    )


def overwrite_month_partitions(run: Run, summary: DataFrame) -> DataFrame:
    """Overwrite the month partitions of `telemetry_all_tags` for which `summary` has rows."""
    table = MonthlyTable(run.output / "telemetry_all_tags")
    rows = _with_month_columns(summary)
    run.write(table, rows)
    return table.read_marking(run.label, "reloaded", rows.schema)


def extract_months(run: Run) -> DataFrame:
    """Run the steps of `telemetry_monthly` within an existing run."""
    resolved_tags = tags.filter_resolved_tags(_store_tags(run)).select("tag")
    months = run.settings.telemetry.months
    max_gap = run.settings.telemetry.max_gap_seconds
    samples = select_samples_for_months(
        run.landed.table("sensor_samples"), months, resolved_tags, max_gap
    )
    if run.figures["tag_web_ids"]["tag_bytes"] <= MAX_BROADCAST_TAG_BYTES:
        filtered_samples = samples.join(F.broadcast(resolved_tags), "tag", "left_semi")
        summary = time_weighting.summarize_selected_samples(
            filtered_samples, months, max_gap=max_gap
        )
    else:
        # A shuffle join is far cheaper after aggregating to at most one row per tag and bucket.
        summary = time_weighting.summarize_selected_samples(
            samples, months, max_gap=max_gap
        )
        summary = summary.join(resolved_tags, "tag", "left_semi")
    return _store_months(run, "telemetry_monthly", _with_month_columns(summary))


def web_ids(run: Run) -> DataFrame:
    """Return the listed tags with their point ids, without storing anything."""
    return _resolve(run, _read_listed_tags(run))


def _read_listed_tags(run: Run) -> DataFrame:
    return tags.get_listed_tags(run.landed.table("turbine_tags"))


def _resolve(run: Run, listed: DataFrame) -> DataFrame:
    return tags.resolve_tags(
        listed, historian.extract_web_ids(run.landed.table("tag_lookups"))
    )


def _store_tags(run: Run) -> DataFrame:
    return _store_web_ids(run, run.store("listed_tags", _read_listed_tags(run)))


def _store_web_ids(run: Run, listed: DataFrame) -> DataFrame:
    stored = run.store(
        "tag_web_ids",
        _resolve(run, listed),
        resolved_tags="count(web_id)",
        unresolved_tags="count_if(web_id IS NULL)",
        tag_bytes="coalesce(sum(octet_length(tag)), 0)",
        resolved_share=format_percentage("count(web_id)", "count(*)"),
    )
    run.warn("tag_web_ids", "unresolved_tags", "tags have no point id")
    return stored


def _entries(run: Run) -> DataFrame:
    _, n_bytes = run.landed.usage("summary_responses")
    n_tasks = n_bytes // _RESPONSE_BYTES_PER_TASK
    if n_tasks > run.spark.sparkContext.defaultParallelism:
        return historian.summary_entries(run.landed.table("summary_responses"), n_tasks)
    return historian.summary_entries(run.landed.documents("summary_responses"))


def _quarantine_entries(run: Run, entries: DataFrame) -> DataFrame:
    rejects = historian.count_rejected_entries(entries)
    return run.report(
        "summary_rejects", rejects, "responses, tags or kinds of entry were rejected"
    )


def _read_landed_aggregates(run: Run) -> DataFrame:
    valid_entries = historian.filter_valid_entries(_entries(run))
    return landed.build_monthly_stats(
        valid_entries, web_ids(run), run.settings.telemetry.months
    )


def _with_month_columns(summary: DataFrame) -> DataFrame:
    return summary.selectExpr(
        "tag", "bucket_start", *STAT_COLUMNS, *month_partition_columns("bucket_start")
    )


def _store_months(run: Run, name: str, rows: DataFrame) -> DataFrame:
    table = MonthlyTable(run.output / name)
    month_filters = {
        f"rows_{year}_{month:02d}": f"data_year = {year} AND data_month = {month}"
        for year, month in run.settings.telemetry.months
    }
    run.write(
        table,
        rows,
        **{
            metric: f"count_if({predicate})"
            for metric, predicate in month_filters.items()
        },
    )
    row_count = run.figures[name]["row_count"]
    tag_count = run.figures["tag_web_ids"]["resolved_tags"]
    run.record(
        f"{name}_per_tag", rows_per_tag=row_count / tag_count if tag_count else 0.0
    )
    return table.read(rows.schema).filter(" OR ".join(month_filters.values()))
