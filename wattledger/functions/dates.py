"""Helpers for dates in column titles, epoch and ISO timestamps, and UTC calendar months."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from wattledger.functions.sql import array, literal

MICROS_PER_SECOND = 1_000_000
BUCKET_MICROS = 600 * MICROS_PER_SECOND
HOUR_MICROS = 3600 * MICROS_PER_SECOND
DAY_MICROS = 24 * HOUR_MICROS

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
ISO_SECONDS_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"
SQL_DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Separators for month-day-year dates in column titles, in order of precedence.
TITLE_SEPARATORS = ("/", "-", ".")
# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 69

# Epoch milliseconds at the start of year 1 (inclusive) and year 10000 (exclusive).
EPOCH_MILLIS_FROM = -62_135_596_800_000
EPOCH_MILLIS_UNTIL = 253_402_300_800_000

_ZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)?"
_ISO_COMMON_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE_PATTERN})?\z"
)
_ISO_GENERAL_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ]"
    rf"(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?{_ZONE_PATTERN}\z"
)

Month = tuple[int, int]


def parse_title_date(title: str, overrides: Mapping[str, date]) -> str:
    """Extract a word-bounded month-day-year date from a column title, or null if there is none.

    Only the leftmost match for each separator is tried. Entries in `overrides` take precedence.
    """
    matches = array(
        f"regexp_extract({title}, {literal(_title_pattern(separator))}, 1)"
        for separator in TITLE_SEPARATORS
    )
    year = f"""CASE length(part[2])
        WHEN 2 THEN int(part[2]) + IF(int(part[2]) < {CENTURY_PIVOT}, 2000, 1900)
        WHEN 4 THEN IF(part[2] = '0000', NULL, int(part[2]))
    END"""
    dates = f"""transform(
        transform(filter({matches}, found -> found != ''), found -> split(found, '[^0-9]')),
        part -> date(try_make_timestamp_ntz({year}, int(part[0]), int(part[1]), 0, 0, 0)))"""
    override_exprs = [
        f"IF({title} = {literal(t)}, {literal(day)}, NULL)"
        for t, day in overrides.items()
    ]
    return (
        f"coalesce({', '.join([*override_exprs, f'get(array_compact({dates}), 0)'])})"
    )


def _title_pattern(separator: str) -> str:
    word_chars = r"\p{L}\p{N}_"
    date_pattern = f"[{separator}]".join(("[0-9]{1,2}", "[0-9]{1,2}", "[0-9]{2,4}"))
    return f"(?:^|[^{word_chars}])({date_pattern})(?![{word_chars}])"


def epoch_millis_to_timestamp(milliseconds: str) -> str:
    """Floor epoch milliseconds (a double) to a timestamp; null outside the years 1-9999."""
    return f"""IF({milliseconds} >= {EPOCH_MILLIS_FROM}D AND {milliseconds} < {EPOCH_MILLIS_UNTIL}D,
        timestamp_millis(floor({milliseconds})), NULL)"""


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 string as a timestamp, or null if invalid. The time zone defaults to UTC.

    Spark's cast accepts unwanted input, such as a bare year, but rejects the compact and
    reduced-precision formats, so those are normalized first.
    """
    normalized = f"regexp_replace({text}, {literal(_ISO_GENERAL_PATTERN)}, '$1-$2-$3T$4:$5:$6.$70$8')"
    return f"""CASE
        WHEN {text} RLIKE {literal(_ISO_COMMON_PATTERN)} THEN try_cast({text} AS timestamp)
        WHEN {text} RLIKE {literal(_ISO_GENERAL_PATTERN)}
            THEN try_cast(regexp_replace({normalized}, ':(?=[:.])', ':00') AS timestamp)
    END"""


def format_timestamp(timestamp: str, pattern: str) -> str:
    """Format a date or timestamp using one of this module's patterns."""
    return f"date_format({timestamp}, {literal(pattern)})"


def month_partition_columns(timestamp: str) -> list[str]:
    """Derive the `data_year` and `data_month` partition columns used by monthly tables."""
    return [f"year({timestamp}) AS data_year", f"month({timestamp}) AS data_month"]


def merge_month_ranges(months: Iterable[Month]) -> list[tuple[datetime, datetime]]:
    """Return half-open UTC ranges covering the given months, merging adjacent months."""
    ranges: list[tuple[datetime, datetime]] = []
    for year, month in sorted(set(months)):
        start = datetime(year, month, 1, tzinfo=UTC)
        end = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=UTC)
        if ranges and ranges[-1][1] == start:
            start = ranges.pop()[0]
        ranges.append((start, end))
    return ranges


def in_months(timestamp: str, months: Iterable[Month]) -> str:
    """Check whether a timestamp is in `months`, using ranges to allow Parquet predicate pushdown."""
    predicates = (
        f"{timestamp} >= {literal(start)} AND {timestamp} < {literal(end)}"
        for start, end in merge_month_ranges(months)
    )
    return f"({' OR '.join(predicates)})"
