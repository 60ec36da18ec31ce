"""Display formatting for currency, ranges, percentages and claim names."""

from wattledger.functions.dates import SQL_DATETIME_FORMAT, format_timestamp
from wattledger.functions.numbers import rounded_ratio
from wattledger.functions.sql import literal
from wattledger.settings import SheetLayout

# Separates site and accident in the tracker's claim names. The double space is intentional.
NAME_SEPARATOR = " -  "


def format_currency(amount: str) -> str:
    """Format an amount as dollars and cents, e.g. '$125,000.50' or '$-1,234.50'."""
    return f"concat('$', format_number({amount}, 2))"


def format_price_range(low: str, high: str) -> str:
    """Format a price range as '$-12.50 - $30.00', or 'N/A' if either bound is null."""
    low, high = (f"format_number({price}, '0.00')" for price in (low, high))
    return f"coalesce(concat('$', {low}, ' - $', {high}), 'N/A')"


def format_date_range(start: str, end: str) -> str:
    """Format a range as '2024-10-01 00:00:00 to 2025-03-15 00:00:00'; 'N/A' if a bound is null."""
    formatted = f"concat({format_timestamp(start, SQL_DATETIME_FORMAT)}, ' to ', {format_timestamp(end, SQL_DATETIME_FORMAT)})"
    return f"coalesce({formatted}, 'N/A')"


def format_percentage(count: str, total: str) -> str:
    """Format `count` as a percentage of `total`, e.g. '87.5%', or '0.0%' if the total is zero."""
    return f"concat(format_number({rounded_ratio(f'100 * {count}', total, 1)}, '0.0'), '%')"


def format_month(year: str, month: str) -> str:
    """Format a year and month as '2024_07'."""
    return f"concat({year}, '_', lpad({month}, 2, '0'))"


def claim_name_formula(layout: SheetLayout) -> str:
    """Return the spreadsheet formula equivalent to `claim_name`, as a SQL literal."""
    return literal(
        f"=IF([{layout.claim_id}]@row <> 0, "
        f'[{layout.site}]@row + "{NAME_SEPARATOR}" + [{layout.accident}]@row, "")'
    )


def claim_name(claim_id: str, site: str, accident: str) -> str:
    """Build the claim name as the tracker's formula does; empty if the row has no claim."""
    name = f"concat(coalesce({site}, ''), {literal(NAME_SEPARATOR)}, coalesce({accident}, ''))"
    return f"IF({claim_id} NOT IN ('', '0'), {name}, '')"
