"""Parsers for the historian's batch responses, which have one JSON key per requested tag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.dates import parse_iso_timestamp
from wattledger.functions.numbers import parse_double
from wattledger.functions.sql import with_columns_evaluated_once
from wattledger.sources.json_text import with_parsed_object

# HTTP 207 (Multi-Status) is a batch in which some tags may have failed.
_IS_SUCCESS = "coalesce(http_status IN (200, 207), false)"
_SUCCESS_BODY = f"IF({_IS_SUCCESS}, response_json, NULL)"

_RESPONSE_COLUMNS = ("response_id", "range_start", "fetched_at")

_LOOKUP_BODY_SCHEMA = (
    "map<string, struct<Content: struct<Items: array<struct<WebId: string>>>>>"
)

# The value is a variant because no other type distinguishes an explicit null from a missing field.
_SUMMARY_BODY_SCHEMA = """map<string, struct<
    Status: string,
    Content: struct<Items: array<struct<
        Type: string, Value: struct<Timestamp: string, Value: variant>>>>>>"""


def extract_web_ids(lookups_df: DataFrame) -> DataFrame:
    """Return one row per lookup and tag whose first search result has a WebId."""
    return (
        with_parsed_object(lookups_df, _SUCCESS_BODY, _LOOKUP_BODY_SCHEMA, "body")
        .selectExpr("lookup_id", "fetched_at", "explode(body) AS (tag, answer)")
        .selectExpr("* EXCEPT (answer)", "get(answer.Content.Items, 0).WebId AS web_id")
        .filter("web_id IS NOT NULL")
    )


def summary_entries(responses_df: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Parse each summary response once and return all its entries, valid or not.

    There is one row per entry, and one for each response or tag that was rejected as a whole.
    `reason` is the row's first validation failure, or null. Duplicate entries are detected within a
    response, reusing the partitioning from deduplicating the redelivered responses.
    If `n_tasks` is set, the deduplicated responses are repartitioned to that many tasks for parsing.
    """
    deduplicated_df = responses_df.dropDuplicates(["response_id"])
    if n_tasks:
        deduplicated_df = deduplicated_df.repartition(n_tasks, "response_id")
    entries = _explode_entries(_explode_tags(deduplicated_df))
    timestamp_expr = f"IF(reason IS NULL, {parse_iso_timestamp('time_text')}, NULL)"
    return with_columns_evaluated_once(
        entries, bucket_start=timestamp_expr, figure=parse_double("figure_text")
    ).selectExpr(
        "* EXCEPT (reason, time_text, figure_text)",
        """CASE
            WHEN reason IS NOT NULL THEN reason
            WHEN bucket_start IS NULL THEN 'bad_time'
            WHEN count(*) OVER (PARTITION BY response_id, tag, bucket_start, summary_type) > 1
                THEN 'repeated'
            WHEN figure IS NULL THEN 'no_figure'
        END AS reason""",
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with a type and timestamp. `figure` may be null; `repeated` flags duplicates."""
    return entries.filter("bucket_start IS NOT NULL").selectExpr(
        "* EXCEPT (reason)", "reason <=> 'repeated' AS repeated"
    )


def count_rejected_entries(entries: DataFrame) -> DataFrame:
    """Count the rejected entries by response, tag and reason."""
    return (
        entries.filter("reason IS NOT NULL")
        .groupBy("response_id", "tag", "reason")
        .count()
        .withColumnRenamed("count", "occurrences")
    )


def _explode_tags(responses_df: DataFrame) -> DataFrame:
    """Return one row per tag with its `items`, or one with a null tag per rejected response."""
    response_reason_expr = f"""CASE
        WHEN NOT {_IS_SUCCESS} THEN 'http_error'
        WHEN body IS NULL THEN 'bad_json'
    END"""
    return (
        with_parsed_object(responses_df, _SUCCESS_BODY, _SUMMARY_BODY_SCHEMA, "body")
        .selectExpr(*_RESPONSE_COLUMNS, "body", f"{response_reason_expr} AS reason")
        .selectExpr(
            *_RESPONSE_COLUMNS, "reason", "explode_outer(body) AS (tag, answer)"
        )
        .filter("tag IS NOT NULL OR reason IS NOT NULL")
        .selectExpr(
            *_RESPONSE_COLUMNS,
            "tag",
            "answer.Content.Items AS items",
            f"""CASE
                WHEN reason IS NOT NULL THEN reason
                WHEN NOT {parse_double('answer.Status')} <=> 200 THEN 'tag_error'
                WHEN coalesce(array_size(answer.Content.Items), 0) = 0 THEN 'no_items'
            END AS reason""",
        )
    )


def _explode_entries(tags_df: DataFrame) -> DataFrame:
    """Return one row per entry with string fields, or one with null fields per rejected tag."""
    return tags_df.selectExpr(
        "* EXCEPT (items)",
        "posexplode_outer(IF(reason IS NULL, items, NULL)) AS (place, item)",
    ).selectExpr(
        *_RESPONSE_COLUMNS,
        "tag",
        "place + 1 AS item_no",
        "item.Type AS summary_type",
        "item.Value.Timestamp AS time_text",
        "string(item.Value.Value) AS figure_text",
        """CASE
            WHEN reason IS NOT NULL THEN reason
            WHEN item.Type IS NULL OR item.Value.Timestamp IS NULL OR item.Value.Value IS NULL
                THEN 'incomplete'
        END AS reason""",
    )
