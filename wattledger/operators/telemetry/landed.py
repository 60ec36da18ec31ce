"""Pivot landed historian summaries to one row per tag and bucket, and check their quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattledger.functions.dates import (
    BUCKET_MICROS,
    Month,
    in_months,
    month_partition_columns,
    merge_month_ranges,
)
from wattledger.functions.labels import format_month, format_percentage
from wattledger.functions.numbers import rounded_ratio
from wattledger.functions.sql import array, exprs, is_in, literal
from wattledger.operators.keyed import match
from wattledger.operators.telemetry.tags import filter_resolved_tags

# Maps each output column to its historian summary type.
SUMMARY_TYPES = {
    "avg_reading": "Average",
    "min_reading": "Minimum",
    "max_reading": "Maximum",
}

_ALL_MONTHS = "all"


def filter_valid_items(items: DataFrame) -> DataFrame:
    """Keep items that have a supported summary type and are not duplicated in their response."""
    return items.filter(
        f"NOT repeated AND {is_in('summary_type', SUMMARY_TYPES.values())}"
    )


def pivot_latest_stats(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one row per `keys` and one column per summary type.

    Each value comes from the latest response containing that type, even if the value is null.
    Ties on `fetched_at` go to the response that landed first.
    """
    recency_order = "struct(fetched_at, ~response_id)"
    return items.groupBy(*keys).agg(
        *exprs(
            *(
                f"max_by(figure, IF(summary_type = '{summary_type}', {recency_order}, NULL)) AS {column}"
                for column, summary_type in SUMMARY_TYPES.items()
            )
        )
    )


def build_monthly_stats(
    items: DataFrame, tags: DataFrame, months: Sequence[Month]
) -> DataFrame:
    """Return the stats of resolved tags, with partition columns for each request's month."""
    valid_items = filter_valid_items(items).filter(in_months("range_start", months))
    keys = ["tag", "bucket_start", "data_year", "data_month"]
    stats = pivot_latest_stats(
        valid_items.selectExpr("*", *month_partition_columns("range_start")), keys
    )
    return match(stats, filter_resolved_tags(tags).select("tag"), ["tag"]).select(
        "tag", "bucket_start", *SUMMARY_TYPES, "data_year", "data_month"
    )


def summarize_coverage(
    stats: DataFrame, tags: DataFrame, months: Sequence[Month]
) -> DataFrame:
    """Count listed tags, resolved tags, rows and rows per tag, for each month and overall."""
    month_labels = array(
        [*(format_month(year, month) for year, month in months), literal(_ALL_MONTHS)]
    )
    tag_counts = tags.agg(
        *exprs("count(*) AS listed", "count(web_id) AS resolved")
    ).selectExpr("*", f"explode({month_labels}) AS month_label")
    row_month_labels = array(
        [format_month("data_year", "data_month"), literal(_ALL_MONTHS)]
    )
    rows_by_tag = (
        stats.selectExpr("tag", f"explode({row_month_labels}) AS month_label")
        .groupBy("tag", "month_label")
        .agg(*exprs("count(*) AS tag_rows"))
    )
    return (
        tag_counts.unionByName(rows_by_tag, allowMissingColumns=True)
        .groupBy("month_label")
        .agg(
            *exprs(
                "max(listed) AS listed_tags",
                "max(resolved) AS resolved_tags",
                f"{format_percentage('max(resolved)', 'max(listed)')} AS resolved_share",
                "coalesce(sum(tag_rows), 0) AS row_count",
                "count(tag) AS tags_with_rows",
                f"{rounded_ratio('sum(tag_rows)', 'max(resolved)', places=2)} AS rows_per_tag",
            )
        )
    )


def find_missing_ranges(
    stats: DataFrame, tags: DataFrame, months: Sequence[Month]
) -> DataFrame:
    """Find the contiguous ranges of buckets in `months` with no average, per resolved tag.

    Gaps are detected between the existing buckets and sentinel rows at both ends of each period, so
    the full grid is never materialized. A tag's window is bounded by the period's bucket count.
    """
    sentinels = array(
        sentinel
        for start, end in merge_month_ranges(months)
        for sentinel in (
            f"struct(unix_micros({literal(start)}) - {BUCKET_MICROS}L AS at, false AS ends_period)",
            f"struct(unix_micros({literal(end)}) AS at, true AS ends_period)",
        )
    )
    existing_buckets = (
        stats.filter(f"avg_reading IS NOT NULL AND {in_months('bucket_start', months)}")
        .selectExpr("tag", "unix_micros(bucket_start) AS at", "false AS ends_period")
        .filter(f"at % {BUCKET_MICROS}L = 0")
    )
    return (
        existing_buckets.union(
            filter_resolved_tags(tags).selectExpr("tag", f"inline({sentinels})")
        )
        .selectExpr(
            "tag",
            "ends_period",
            f"at + {BUCKET_MICROS}L AS opens",
            "lead(at) OVER (PARTITION BY tag ORDER BY at) AS closes",
        )
        .filter("NOT ends_period AND opens < closes")
        .selectExpr(
            "tag",
            "timestamp_micros(opens) AS gap_start",
            "timestamp_micros(closes) AS gap_end",
            f"(closes - opens) DIV {BUCKET_MICROS}L AS missing_buckets",
        )
    )


def audit_landed_stats(
    landed_stats: DataFrame, recomputed_stats: DataFrame
) -> DataFrame:
    """Compare landed and recomputed averages per tag, and count incomplete or inconsistent rows."""
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in SUMMARY_TYPES)
    avg_in_range = "avg_reading BETWEEN min_reading AND max_reading"
    recomputed_averages = recomputed_stats.selectExpr(
        "tag", "bucket_start", "avg_reading AS own_average"
    )
    return (
        landed_stats.join(recomputed_averages, ["tag", "bucket_start"], "left")
        .selectExpr("*", "abs(avg_reading - own_average) AS difference")
        .groupBy("tag")
        .agg(
            *exprs(
                "count(*) AS landed_rows",
                "count(difference) AS compared_rows",
                f"count_if(NOT ({is_complete})) AS incomplete_rows",
                f"count_if({is_complete} AND NOT {avg_in_range}) AS disordered_rows",
                "avg(difference) AS mean_abs_diff",
                "max(difference) AS max_abs_diff",
            )
        )
    )
