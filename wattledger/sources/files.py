"""Readers for manually maintained files: the CSV tag lists and the JSON field mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import InputError
from wattledger.folders import Location
from wattledger.functions.sql import literal

# RFC 4180 as spreadsheets read it. Spark's defaults trim spaces and escape with a backslash.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_tag_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV tag lists in a folder into `file_name` and `tag` columns.

    The lists are either plain files or Spark partition folders named `file_name=<list>`.
    """
    return (
        spark.read.schema("tag string, file_name string")
        .options(pathGlobFilter="*.csv", **CSV_DIALECT)
        .csv(Location(spark, folder).pattern)
        .selectExpr(
            """IF(contains(_metadata.file_path, '/file_name='),
                coalesce(file_name, ''),
                url_decode(replace(_metadata.file_name, '+', '%2B'))) AS file_name""",
            "tag",
        )
    )


def read_field_mapping(
    spark: SparkSession,
    path: str,
    source_member: str = "source_field",
    target_member: str = "target_title",
) -> DataFrame:
    """Read a JSON array of mapping entries into the schema of the landed `field_mapping` table."""
    location = Location(spark, path)
    if not location.exists():
        raise InputError(f"The field mapping is missing at {path}")
    entries_expr = (
        "from_json(value, 'array<map<string, string>>', map('mode', 'FAILFAST'))"
    )
    return (
        spark.read.text(location.pattern, wholetext=True)
        .selectExpr(f"posexplode({entries_expr}) AS (position, entry)")
        .selectExpr(
            "position + 1L AS entry_no",
            f"entry[{literal(source_member)}] AS source_field",
            f"entry[{literal(target_member)}] AS target_title",
        )
    )
