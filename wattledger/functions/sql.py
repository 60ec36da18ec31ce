"""Helpers for escaping literals and building SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as `agg` that do not accept strings."""
    return [F.expr(expression) for expression in expressions]


def with_columns_evaluated_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns whose expressions are too expensive to evaluate more than once per row.

    Predicate pushdown copies a projection's expressions into the filter. Spark cannot push a
    filter below the generator that produces its input, so the expressions are wrapped in a
    single-row generator. The trade-off is that unused columns among them are not pruned.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))") if columns else df


def literal(value: object) -> str:
    """Render a Python scalar, mapping or sequence as a Spark SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value!r}')"
        case datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Spark substitutes ${...} variables before parsing, even inside quotes.
            escaped = (
                value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "\\u0024{")
            )
            return f"'{escaped}'"
        case Mapping():
            return f"map({', '.join(f'{literal(k)}, {literal(v)}' for k, v in value.items())})"
        case Iterable():
            return array(map(literal, value))
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def quote_identifier(name: object) -> str:
    """Quote and escape a name for use as a SQL identifier."""
    return f"`{str(name).replace('`', '``')}`"


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an IN predicate from Python `values`, or `false` if `values` is empty."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"
