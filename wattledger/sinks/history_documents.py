"""Serialize and parse price histories as historian documents: `{"Columns": ..., "Rows": [...]}`.

Each portfolio's document is stored as one JSON file with one row per line. Rows are encoded in
parallel, streamed to the file and read back line by line, so no task holds a whole document in
memory. External documents may use any layout and different field names.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame

from wattledger.folders import Location
from wattledger.functions.dates import ISO_SECONDS, format_timestamp
from wattledger.functions.numbers import finite_or_null
from wattledger.functions.sql import (
    with_columns_evaluated_once,
    literal,
    quote_identifier,
)
from wattledger.operators.ordered import number_presorted_rows, number_rows
from wattledger.settings import HistoryDocumentFormat
from wattledger.sinks.tables import FileFormat, SnapshotTable
from wattledger.sources.json_lists import split_json_arrays
from wattledger.sources.json_text import with_parsed_object
from wattledger.sources.small_files import empty_files, many_files_per_task

# Row fields in the historian's table document, with their declared types.
HISTORY_FIELD_TYPES = {
    "ElementCode": "String",
    "PlantName": "String",
    "GlobalPlantcode": "String",
    "PlantCode": "String",
    "Subplant": "Int64",
    "PriceStartDate": "DateTime",
    "ThresholdPrice": "Double",
}
_ROW_SCHEMA = """struct<
    ElementCode: string, PlantName: string, GlobalPlantcode: string, PlantCode: string,
    Subplant: bigint, PriceStartDate: string, ThresholdPrice: double>"""
# History columns, with the Spark types of their source JSON fields.
_COLUMN_TYPES = {
    "element_code": "string",
    "plant_name": "string",
    "global_plant_code": "string",
    "plant_code": "string",
    "subplant": "bigint",
    "price_start_date": "string",
    "threshold_price": "double",
}

_TEXT_FILE_SCHEMA = "value string, portfolio_id bigint"
_OPENING = '{"Columns": '
_ROWS_FOLLOW = ', "Rows": ['
_CLOSING = "]}"


class DocumentTable(SnapshotTable):
    """A snapshot table partitioned by portfolio, with one document per partition."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder, FileFormat("text"), partition_by=["portfolio_id"])

    def rows(self, label: str) -> DataFrame:
        """Read `portfolio_id`, `row_pos` and `row_json` from the documents written under `label`."""
        is_row = f"value != {literal(_CLOSING)} AND NOT endswith(value, {literal(_ROWS_FOLLOW)})"
        with many_files_per_task(self.folder.spark):
            lines = self.read_label(label, _TEXT_FILE_SCHEMA).filter(is_row)
            numbered = number_presorted_rows(
                lines, ["portfolio_id"], "_metadata.file_block_start", "n"
            )
        return numbered.selectExpr(
            "portfolio_id",
            "n + 1 AS row_pos",
            "trim(LEADING ',' FROM value) AS row_json",
        )


def encode_rows(entries: DataFrame, order_by: list[str]) -> DataFrame:
    """Serialize entries to `row_json`, with a 1-based `row_pos` per portfolio in `order_by` order."""
    row_expr = f"""CAST(struct(
        element_code, plant_name, global_plant_code, plant_code, subplant,
        {format_timestamp('price_start_date', ISO_SECONDS)}, {finite_or_null('threshold_price')}
    ) AS {_ROW_SCHEMA})"""
    return number_rows(entries, ["portfolio_id"], order_by, "position").selectExpr(
        "portfolio_id",
        "position + 1 AS row_pos",
        f"to_json({row_expr}, map('ignoreNullFields', 'false')) AS row_json",
    )


def parse_entries(rows: DataFrame, doc_format: HistoryDocumentFormat) -> DataFrame:
    """Parse `row_json` into typed columns, and add `date_text` and `problem`.

    `problem` is 'bad_date' if the date matches no accepted format, 'bad_value' if a field has the
    wrong type, and null otherwise. Each column takes the value of its first non-null alias.
    """
    aliases = [
        (column, name)
        for column in _COLUMN_TYPES
        for name in getattr(doc_format, column)
    ]
    named_fields = "".join(
        f"{quote_identifier(name)}: {_COLUMN_TYPES[column]}, "
        for column, name in aliases
    )
    # Spark SQL resolves names case-insensitively, so the parsed fields are renamed by position.
    indexed_fields = "".join(
        f"m{i}: {_COLUMN_TYPES[column]}, " for i, (column, _) in enumerate(aliases)
    )
    options = literal({"columnNameOfCorruptRecord": "_unfit"})
    parse_expr = f"from_json(row_json, {literal(f'struct<{named_fields}_unfit: string>')}, {options})"

    def coalesce_aliases(target_column: str) -> str:
        field_refs = (
            f"entry.m{i}"
            for i, (column, _) in enumerate(aliases)
            if column == target_column
        )
        return f"coalesce({', '.join(field_refs)})"

    date_text = coalesce_aliases("price_start_date")
    date_exprs = (
        _parse_date_expr(date_text, pattern) for pattern in doc_format.date_forms
    )
    column_exprs = {column: coalesce_aliases(column) for column in _COLUMN_TYPES}
    column_exprs["price_start_date"] = (
        f"CAST(coalesce({', '.join(date_exprs)}) AS timestamp_ntz)"
    )
    entries = with_columns_evaluated_once(
        rows, entry=f"CAST({parse_expr} AS struct<{indexed_fields}unfit: string>)"
    )
    return with_columns_evaluated_once(
        entries, **column_exprs, date_text=date_text
    ).selectExpr(
        "* EXCEPT (entry, row_json)",
        "row_json",
        """CASE
            WHEN price_start_date IS NULL AND date_text IS NOT NULL THEN 'bad_date'
            WHEN entry.unfit IS NOT NULL THEN 'bad_value'
        END AS problem""",
    )


def decode_rows(
    rows: DataFrame, doc_format: HistoryDocumentFormat = HistoryDocumentFormat()
) -> DataFrame:
    """Parse rows like `parse_entries`, but fail on any invalid row.

    An unparseable date would otherwise become null and be treated as the latest.
    """
    error_expr = """raise_error(format_string('Row %d of the price document of portfolio %d has a %s',
        row_pos, portfolio_id, replace(problem, '_', ' ')))"""
    entries = parse_entries(rows, doc_format)
    return entries.filter(f"IF(problem IS NULL, true, {error_expr})").drop("problem")


def build_default_headers(rows: DataFrame) -> DataFrame:
    """Return the default `columns_json` header for each portfolio in `rows`."""
    columns_expr = f"{literal(json.dumps(HISTORY_FIELD_TYPES))} AS columns_json"
    return rows.filter("row_pos = 1").selectExpr("portfolio_id", columns_expr)


def build_document_lines(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Build the lines of one document per row of `headers`, sorted for `DocumentTable` to write."""
    opening_expr = f"concat({literal(_OPENING)}, columns_json, {literal(_ROWS_FOLLOW)})"
    envelope_expr = (
        f"stack(2, 0L, {opening_expr}, NULL, {literal(_CLOSING)}) AS (row_pos, value)"
    )
    row_lines = rows.selectExpr(
        "portfolio_id", "row_pos", "IF(row_pos = 1, '', ',') || row_json"
    )
    return (
        headers.selectExpr("portfolio_id", envelope_expr)
        .union(row_lines)
        .repartition("portfolio_id")
        .selectExpr("*", "row_pos IS NULL AS is_last")
        .sortWithinPartitions("portfolio_id", "is_last", "row_pos")
        .select("portfolio_id", "value")
    )


def read_document_parts(folder: Location) -> DataFrame:
    """What `split_documents` makes of the files in `portfolio_id=<id>` under `folder`.

    Many tasks read a document, on one line or many, and its rows keep their spelling.
    """
    elements, remainders = split_json_arrays(folder, "portfolio_id bigint", "Rows")
    documents = remainders.select("portfolio_id", "document")
    # Spark skips empty files, which would make a failed download look like an empty history.
    if empty_paths := empty_files(folder, "portfolio_id=*"):
        ids = literal(
            int(path.split("/")[0].removeprefix("portfolio_id="))
            for path in empty_paths
        )
        documents = documents.union(folder.spark.sql(f"SELECT explode({ids}), ''"))
    rows = elements.selectExpr("portfolio_id", "position", _replace_newlines("json"))
    return split_documents(documents).union(rows)


def require_readable(parts: DataFrame) -> DataFrame:
    """Return `parts` with a check that fails the query if any document is malformed."""
    error_expr = "raise_error('The price document of portfolio ' || portfolio_id || ' is unreadable')"
    return parts.selectExpr(
        "portfolio_id", "row_pos", f"coalesce(json, {error_expr}) AS json"
    )


def split_documents(documents: DataFrame) -> DataFrame:
    """Split raw documents of any layout into a header and rows, each as single-line `json`.

    `row_pos` 0 holds Columns, which defaults to `{}`. A document without Rows yields only this
    header. The header is null if the document is not a complete JSON object or has a non-object row.
    """
    parsed = with_parsed_object(
        documents, "document", "struct<Columns: string, Rows: array<string>>", "body"
    )
    has_non_object_row = "exists(body.Rows, text -> NOT left(text, 1) <=> '{')"
    # When parsed as a string, an object or array keeps its raw JSON, but a string loses its quotes.
    columns_expr = """CASE
        WHEN body.Columns IS NULL THEN '{}'
        WHEN left(body.Columns, 1) IN ('{', '[') THEN body.Columns
        ELSE to_json(from_json(document, 'Columns variant').Columns)
    END"""
    parts_expr = f"""IF(body IS NULL OR {has_non_object_row}, array(NULL),
        array({columns_expr}) || coalesce(body.Rows, array()))"""
    return parsed.selectExpr("portfolio_id", f"posexplode({parts_expr})").selectExpr(
        "portfolio_id", "bigint(pos) AS row_pos", f"{_replace_newlines('col')} AS json"
    )


def _parse_date_expr(text_expr: str, pattern: str) -> str:
    """Return SQL that parses `text_expr` with a datetime `pattern`, or yields null on failure.

    Each failed parse costs an exception inside Spark, so parsing is skipped for values that lack a
    separator or quoted letter appearing before the pattern's first optional section.
    """
    segments = pattern.partition("[")[0].split("'")
    required_chars = re.findall("[-/:.]", "".join(segments))
    required_chars += re.findall("[A-Za-z]", "".join(segments[1::2]))
    conditions = (
        f"{text_expr} RLIKE '(?iu)[{char}]'" for char in dict.fromkeys(required_chars)
    )
    return f"IF({' AND '.join(conditions) or 'true'}, try_to_timestamp({text_expr}, {literal(pattern)}), NULL)"


def _replace_newlines(text_expr: str) -> str:
    return rf"replace(replace({text_expr}, '\r', ' '), '\n', ' ')"
