"""Scalar expression helpers built entirely from Spark's built-in functions.

Each takes Spark SQL expression strings, usually column names, and returns an expression string.
They can be nested, used inside SQL lambdas, and passed to `selectExpr`, `where` or `F.expr`. Values
from settings or data must be escaped with `sql.literal` before they are used in an expression.
"""
