"""Resolve listed tags to historian point ids, and build the lookup and summary requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.dates import ISO_SECONDS, merge_month_ranges, format_timestamp
from wattledger.functions.labels import format_month
from wattledger.functions.sql import exprs, literal
from wattledger.operators.keyed import keep_first_per_key
from wattledger.operators.ordered import assign_batches
from wattledger.settings import TelemetryRules


def count_listings(lines: DataFrame) -> DataFrame:
    """Return each listed tag's line count, file count and first file. Tags are not normalized."""
    return (
        lines.filter("tag != ''")
        .groupBy("tag")
        .agg(
            *exprs(
                "count(*) AS line_count",
                "count(DISTINCT file_name) AS file_count",
                "min(file_name) AS first_file",
            )
        )
    )


def get_listed_tags(lines: DataFrame) -> DataFrame:
    """Return the distinct listed tags, each with the id of the first line it appears on."""
    return (
        lines.filter("tag != ''")
        .groupBy("tag")
        .agg(*exprs("min(line_id) AS first_line_id"))
    )


def resolve_tags(tags: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Add `web_id` and `lookup_id` from each tag's latest successful lookup, or nulls if none."""
    latest = keep_first_per_key(lookup_results, ["tag"], "fetched_at DESC, lookup_id")
    return tags.join(latest.select("tag", "web_id", "lookup_id"), "tag", "left")


def filter_resolved_tags(tags: DataFrame) -> DataFrame:
    """Filter the output of `resolve_tags` to tags that have a point id."""
    return tags.filter("web_id IS NOT NULL")


def build_daily_requests(tags: DataFrame, rules: TelemetryRules) -> DataFrame:
    """Build one summary request per batch of resolved tags and UTC day in the configured months."""
    batches = (
        assign_batches(
            filter_resolved_tags(tags),
            [],
            ["first_line_id"],
            rules.tags_per_summary_request,
        )
        .groupBy(*exprs("batch_no AS chunk_no"))
        .agg(
            *exprs("sort_array(collect_list(struct(position, tag, web_id))) AS members")
        )
    )
    day_sequences = ", ".join(
        f"sequence({literal(start.date())}, {literal(end.date())} - 1)"
        for start, end in merge_month_ranges(rules.months)
    )
    return batches.selectExpr(
        "*", f"explode(concat({day_sequences})) AS request_day"
    ).selectExpr(
        "request_day",
        "chunk_no",
        f"{format_month('year(request_day)', 'month(request_day)')} AS month_label",
        f"{format_timestamp('request_day', ISO_SECONDS)} AS start_text",
        f"{format_timestamp('request_day + 1', ISO_SECONDS)} AS end_text",
        "members.tag AS tags",
        "members.web_id AS web_ids",
    )


def build_lookup_requests(tags: DataFrame, rules: TelemetryRules) -> DataFrame:
    """Build one lookup request per batch of listed tags, with a count of its unresolved tags."""
    return (
        assign_batches(tags, [], ["first_line_id"], rules.tags_per_lookup_request)
        .groupBy(*exprs("batch_no AS chunk_no"))
        .agg(
            *exprs(
                "count(*) AS tag_count",
                "count_if(web_id IS NULL) AS unresolved_count",
                "sort_array(collect_list(struct(position, tag))).tag AS tags",
            )
        )
    )
