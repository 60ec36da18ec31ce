"""Parsers for the record service's outage records and id pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.dates import epoch_millis_to_timestamp
from wattledger.functions.json_values import (
    as_number,
    as_text,
    plain_text,
    unwrap_value,
)
from wattledger.functions.numbers import millis_to_hours, parse_double
from wattledger.functions.sql import (
    with_columns_evaluated_once,
    is_in,
    literal,
    quote_identifier,
)
from wattledger.settings import RecordFields
from wattledger.sources.json_text import with_parsed_object

# `RecordFields` attribute names, grouped by how their values are parsed.
TEXT_FIELDS = (
    "plant_name",
    "global_plant_code",
    "technology",
    "unit_number",
    "root_cause",
    "insurable",
)
EPOCH_FIELDS = ("started_at", "ended_at", "reported_at")
NUMBER_FIELDS = ("repair_cost", "downtime_millis", "latitude", "longitude")

# The record service's non-text field types.
_NUMBER_TYPES = ("currency", "duration", "numeric")
_EPOCH_TYPES = ("date", "timestamp")


def decode_records(records_df: DataFrame, field_ids: RecordFields) -> DataFrame:
    """Decode every landed record into typed columns. Missing, null and invalid values become null.

    `fields` keeps all values by field id, for steps that use the field mapping. It is null for a
    malformed record; `claim_id` is null for those and for records without an id. Columns that a
    query does not use are pruned and never computed.
    """
    numeric_fields = (*EPOCH_FIELDS, *NUMBER_FIELDS)
    base_columns = [*records_df.columns, "fields", "claim_id"]
    return (
        _parse_with_claim_id(records_df, "map<string, variant>", field_ids)
        .selectExpr(
            *base_columns,
            *(
                f"{_field_value_expr(getattr(field_ids, name))} AS {name}"
                for name in TEXT_FIELDS
            ),
            *(
                f"string({_field_value_expr(getattr(field_ids, name))}) AS {name}"
                for name in numeric_fields
            ),
        )
        .selectExpr(
            *base_columns,
            *(f"{plain_text(name)} AS {name}" for name in TEXT_FIELDS),
            *(f"{parse_double(name)} AS {name}" for name in numeric_fields),
        )
        .selectExpr(
            *base_columns,
            *TEXT_FIELDS,
            *(f"{epoch_millis_to_timestamp(name)} AS {name}" for name in EPOCH_FIELDS),
            "repair_cost",
            f"{millis_to_hours('downtime_millis')} AS downtime_hours",
            "latitude",
            "longitude",
        )
    )


def explode_field_values(decoded_df: DataFrame, field_types_df: DataFrame) -> DataFrame:
    """Return one row per decoded record and field in `field_types_df`, parsed by the field's type.

    The value is in one of text_value, number_value and time_value; all are null if it is invalid.
    """
    is_number = is_in("field_type", _NUMBER_TYPES)
    is_epoch = is_in("field_type", _EPOCH_TYPES)
    exploded_df = decoded_df.selectExpr(
        "* EXCEPT (fields)", "explode(fields) AS (field_id, member)"
    )
    return (
        exploded_df.join(field_types_df, "field_id")
        .selectExpr("*", f"{unwrap_value('member')} AS value")
        .selectExpr(
            "*",
            f"IF({is_number} OR {is_epoch}, {as_number('value')}, NULL) AS figure",
            f"IF({is_number} OR {is_epoch}, NULL, {plain_text('value')}) AS text",
        )
        .selectExpr(
            "* EXCEPT (member, value, figure, text)",
            f"{_preserve_large_integer('text', 'field_id')} AS text_value",
            f"IF({is_number}, figure, NULL) AS number_value",
            f"IF({is_epoch}, {epoch_millis_to_timestamp('figure')}, NULL) AS time_value",
        )
    )


def find_unusable_records(records_df: DataFrame, field_ids: RecordFields) -> DataFrame:
    """Return the distinct landed records with no claim id, with the reject reason and raw JSON.

    Only the id is decoded; the parser validates and skips the other fields.
    """
    return filter_rejected_records(
        _parse_with_claim_id(
            records_df,
            f"struct<{quote_identifier(field_ids.claim_id)}: variant>",
            field_ids,
        )
    )


def filter_rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return the same result as `find_unusable_records` for already decoded records."""
    return (
        decoded_df.filter("claim_id IS NULL")
        .selectExpr(
            "portfolio_id",
            "fetch_id",
            "string(NULL) AS claim_id",
            "IF(fields IS NULL, 'bad_json', 'no_id') AS reason",
            "record_json",
        )
        .distinct()
    )


def extract_page_ids(pages_df: DataFrame, field_ids: RecordFields) -> DataFrame:
    """Deduplicate the pages and return one row per id on each, in either response format."""
    page_schema = f"""struct<
        record: array<struct<f: struct<`#text`: string>>>,
        data: array<struct<{quote_identifier(field_ids.claim_id)}: struct<value: string>>>>"""
    parsed_df = with_parsed_object(
        pages_df.distinct(), "response_json", page_schema, "page"
    )
    claim_ids_expr = f"""CASE
        WHEN page.record IS NOT NULL THEN page.record.f.`#text`
        WHEN NOT array_contains(json_object_keys(response_json), 'record')
            THEN page.data.{quote_identifier(field_ids.claim_id)}.value
    END"""
    return parsed_df.selectExpr(
        "portfolio_id", "page_id", f"explode({claim_ids_expr}) AS claim_id"
    ).filter("claim_id != ''")


def _parse_with_claim_id(
    records_df: DataFrame, fields_schema: str, field_ids: RecordFields
) -> DataFrame:
    parsed_df = (
        with_parsed_object(records_df, "record_json", fields_schema, "fields")
        .selectExpr("*", f"{_field_value_expr(field_ids.claim_id)} AS id_value")
        .selectExpr("*", f"{as_text('id_value')} AS id_text")
    )
    id_expr = _preserve_large_integer("id_text", literal(str(field_ids.claim_id)))
    return with_columns_evaluated_once(
        parsed_df, claim_id=f"IF(id_text = '', NULL, {id_expr})"
    )


def _preserve_large_integer(text_expr: str, field_id_expr: str) -> str:
    """Return SQL for `text_expr`, or the raw token if it is an integer too large for a variant."""
    json_paths = (
        f"""concat("$['", {field_id_expr}, "']{suffix}")""" for suffix in (".value", "")
    )
    raw_token = f"coalesce({', '.join(f'get_json_object(record_json, {path})' for path in json_paths)})"
    was_rounded = f"contains({text_expr}, 'E') AND {text_expr} RLIKE '[0-9]E[0-9]+$'"
    return f"IF({was_rounded} AND {raw_token} RLIKE '^-?[0-9]+$', {raw_token}, {text_expr})"


def _field_value_expr(field_id: str | None) -> str:
    if field_id is None:
        return "CAST(NULL AS variant)"
    return unwrap_value(f"fields[{literal(str(field_id))}]")
