"""Format record values for the tracker, and report data quality issues that formatting masks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.functions.dates import (
    ISO_SECONDS_UTC,
    epoch_millis_to_timestamp,
    format_timestamp,
)
from wattledger.functions.json_values import (
    as_number,
    as_text,
    plain_text,
    unwrap_value,
)
from wattledger.functions.labels import format_currency
from wattledger.functions.numbers import millis_to_hours, parse_double
from wattledger.functions.sql import (
    array,
    with_columns_evaluated_once,
    exprs,
    is_in,
    literal,
)
from wattledger.operators.claims.mapping import FieldMapping, read_configuration
from wattledger.settings import ClaimRules, FieldFormats

# Record service field types that hold numbers and epoch milliseconds, respectively.
NUMBER_TYPES = ("currency", "duration", "numeric")
EPOCH_TYPES = ("date", "timestamp")


def with_details(
    claims_df: DataFrame,
    mapping: FieldMapping,
    formats: FieldFormats,
    rules: ClaimRules,
) -> DataFrame:
    """Replace each record's `fields` with `details`, an array ordered by `mapping.source_fields`.

    Each element has a `source_field` and either a `text_value` or a `number_value`. One of the two
    is always set: missing and invalid values are replaced with the tracker's defaults.
    """
    indexed_labels = list(enumerate(mapping.source_fields))
    passthrough_cols = [name for name in claims_df.columns if name != "fields"]

    def field_lookup_expr(label: str) -> str:
        return f"fields[string({literal(mapping.field_ids.get(label))})]"

    details_expr = array(
        _detail_expr(label, f"value_{i}", f"number_{i}", formats, rules)
        for i, label in indexed_labels
    )
    values_df = claims_df.selectExpr(
        *passthrough_cols,
        *(
            f"{unwrap_value(field_lookup_expr(label))} AS value_{i}"
            for i, label in indexed_labels
        ),
    ).selectExpr(
        "*", *(f"{as_number(f'value_{i}')} AS number_{i}" for i, _ in indexed_labels)
    )
    return with_columns_evaluated_once(values_df, details=details_expr).select(
        *passthrough_cols, "details"
    )


def _detail_expr(
    label: str,
    value_col: str,
    number_col: str,
    formats: FieldFormats,
    rules: ClaimRules,
) -> str:
    default_text = formats.missing_text_by_label.get(label, formats.missing_text)
    text_expr = "string(NULL)"
    number_expr = "double(NULL)"
    if label.endswith(formats.date_suffix):
        default_text = formats.missing_date
        text_expr = f"coalesce({format_timestamp(epoch_millis_to_timestamp(number_col), ISO_SECONDS_UTC)}, {as_text(value_col)})"
    elif label in formats.coordinates:
        number_expr = f"coalesce({number_col}, 0)"
    elif label in formats.durations:
        number_expr = f"coalesce({millis_to_hours(number_col)}, 0)"
    elif label in formats.costs:
        text_expr = format_currency(f"coalesce({number_col}, 0)")
    else:
        text_expr = plain_text(
            value_col,
            f"string({value_col})" if rules.show_objects_without_text else "''",
        )
    is_missing = f"({value_col} IS NULL OR is_variant_null({value_col}))"
    return f"""struct(
        {literal(label)} AS source_field,
        IF({is_missing}, {literal(default_text)}, {text_expr}) AS text_value,
        IF({is_missing}, NULL, {number_expr}) AS number_value)"""


def explode_details(claims_df: DataFrame) -> DataFrame:
    """Explode the output of `with_details` into one row per claim and mapped field."""
    return claims_df.selectExpr(
        "portfolio_id", "claim_id", "origin", "inline(details)"
    ).select(
        "portfolio_id",
        "claim_id",
        "source_field",
        "origin",
        "text_value",
        "number_value",
    )


def summarize_field_quality(
    outages_df: DataFrame, record_fields_df: DataFrame
) -> DataFrame:
    """Count missing, empty, invalid ('unfit') and valid ('good') values per portfolio and field."""
    metadata_cols = ("field_id", "field_label", "field_type")
    field_list_expr = array(
        f"struct({', '.join(map(literal, row))})"
        for row in read_configuration(
            record_fields_df.select(*metadata_cols), "The field list"
        )
    )
    field_list_type = (
        f"array<struct<{', '.join(f'{name}: string' for name in metadata_cols)}>>"
    )
    is_numeric = is_in("field_type", NUMBER_TYPES + EPOCH_TYPES)
    grade_expr = f"""CASE
        WHEN text IS NULL THEN 'missing'
        WHEN text = '' THEN 'empty'
        WHEN {is_numeric} AND amount IS NULL THEN 'unfit'
        WHEN {is_in('field_type', EPOCH_TYPES)} AND {epoch_millis_to_timestamp('amount')} IS NULL THEN 'unfit'
        ELSE 'good'
    END"""
    grades = ("missing", "empty", "unfit", "good")
    return (
        outages_df.selectExpr(
            "portfolio_id",
            "fields",
            f"inline(CAST({field_list_expr} AS {field_list_type}))",
        )
        .selectExpr(
            "* EXCEPT (fields)", f"string({unwrap_value('fields[field_id]')}) AS text"
        )
        .selectExpr("*", f"IF({is_numeric}, {parse_double('text')}, NULL) AS amount")
        .selectExpr("*", f"{grade_expr} AS grade")
        .groupBy("portfolio_id", "field_id", "field_label")
        .agg(
            *exprs(
                "count(*) AS claim_count",
                *(f"count_if(grade = '{name}') AS {name}_count" for name in grades),
            )
        )
    )
