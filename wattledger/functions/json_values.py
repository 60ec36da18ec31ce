"""Helpers for loosely typed JSON, stored as variants to distinguish strings from objects."""

from wattledger.functions.numbers import parse_double


def is_object(value: str) -> str:
    """Check whether a variant is a JSON object."""
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def unwrap_value(field: str) -> str:
    """Extract `v` from `{"value": v}` or a bare `v`. An object without "value" yields null."""
    bare_value = f"IF({is_object(field)}, NULL, {field})"
    return f"coalesce(try_variant_get({field}, '$.value'), {bare_value})"


def as_text(value: str) -> str:
    """Convert a variant to a string, preserving the '.0' in 12.0 that a plain cast would drop."""
    is_integer_string = f"string({value}) RLIKE '^-?[0-9]{{1,18}}$'"
    is_decimal_type = f"startswith(schema_of_variant({value}), 'DECIMAL')"
    return f"concat(string({value}), IF({is_integer_string} AND {is_decimal_type}, '.0', ''))"


def as_number(value: str) -> str:
    """Convert a JSON number or finite decimal string to a double; anything else yields null."""
    return parse_double(f"string({value})")


def plain_text(value: str, default: str = "''") -> str:
    """Convert a variant to a string. A rich-text object yields its '#text' field, or `default`."""
    text_field = f"""try_variant_get({value}, '$["#text"]', 'string')"""
    return (
        f"IF({is_object(value)}, coalesce({text_field}, {default}), {as_text(value)})"
    )
