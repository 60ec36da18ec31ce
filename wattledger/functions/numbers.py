"""Numeric parsing for manually entered text, and exact integer arithmetic."""

from wattledger.functions.sql import literal

# Stricter than Spark's cast, which also accepts 'NaN', 'Infinity', '7d' and hexadecimal floats.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return f"nanvl({value}, double(NULL))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('Infinity'), {value}, NULL)"


def parse_double(text: str) -> str:
    """Parse a finite decimal string as a double, or null. Allows sign, exponent and outer spaces."""
    value = finite_or_null(f"try_cast({text} AS double)")
    return f"IF({text} RLIKE {literal(DECIMAL_PATTERN)}, {value}, NULL)"


def parse_bigint(text: str) -> str:
    """Parse a decimal string as a bigint, truncating toward zero; null if invalid or on overflow.

    Accepts the same formats as `parse_double`, but preserves digits that a double would lose.
    """
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE
        WHEN {text} NOT RLIKE {literal(DECIMAL_PATTERN)} THEN NULL
        WHEN {magnitude} < 1e15 THEN bigint(double({text}))
        WHEN {magnitude} < 1e19 THEN try_cast(try_cast({text} AS decimal(38, 19)) AS bigint)
    END"""


def floor_to(value: str, step: int) -> str:
    """Round an integer down to a multiple of `step`, toward negative infinity."""
    return f"({value} - pmod({value}, {step}L))"


def ceil_to(value: str, step: int) -> str:
    """Round an integer up to a multiple of `step`."""
    return f"({value} + pmod(-({value}), {step}L))"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide two counts, rounding half to even at `places` decimals; 0 for a zero or null divisor.

    Uses integer arithmetic because floating-point division cannot reliably detect exact ties.
    """
    scaled = f"({numerator}) * {10**places}L"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} DIV {divisor})"
    should_round_up = f"2 * ({scaled} % {divisor}) + {quotient} % 2 > {divisor}"
    return f"coalesce(({quotient} + int({should_round_up})) / {10**places}D, 0D)"


def millis_to_hours(milliseconds: str) -> str:
    """Convert a duration in milliseconds to fractional hours."""
    return f"({milliseconds} / 3600000D)"
