"""Strict parsing of the JSON documents that the services return."""

import secrets

from pyspark.sql import DataFrame

from wattledger.functions.sql import with_columns_evaluated_once, literal

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Random, so that an input document cannot forge the end of the envelope.
_SENTINEL = secrets.randbits(56)


def with_parsed_object(
    df: DataFrame, json_expr: str, schema: str, output_column: str
) -> DataFrame:
    """Parse `json_expr` into `output_column`, which is null unless it is one complete JSON object.

    Spark's parser ignores anything after the first value and returns partial results for malformed
    documents. The text is therefore wrapped in an envelope whose trailing sentinel field is reached
    only if the document is well formed.
    """
    envelope_expr = f"""concat('{{"body":[', {json_expr}, '],"seal":{_SENTINEL}}}')"""
    envelope_schema = f"body array<{schema}>, seal bigint, damage string"
    parsed_expr = f"from_json({envelope_expr}, {literal(envelope_schema)}, {literal(_STRICT_JSON_OPTIONS)})"
    is_valid = f"envelope.seal = {_SENTINEL} AND envelope.damage IS NULL AND size(envelope.body) = 1"
    output_exprs = {output_column: f"IF({is_valid}, envelope.body[0], NULL)"}
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, envelope=parsed_expr), **output_exprs
    ).drop("envelope")


def quote_scalar_values(json_expr: str, field_name: str, new_name: str) -> str:
    """Return SQL that turns each numeric or boolean `field_name` into a string field `new_name`.

    Spark's parser preserves neither a value's formatting, as in 12.50, nor whether it was quoted.
    The pattern cannot match inside a string, where quotes are backslash-escaped.
    """
    unquoted_pattern = rf'"{field_name}"(?<=[{{,\s]"{field_name}")\s*:\s*({JSON_NUMBER_PATTERN}|true|false)(?=\s*[,}}])'
    return f"""regexp_replace({json_expr}, {literal(unquoted_pattern)}, '"{new_name}":"$1"')"""
