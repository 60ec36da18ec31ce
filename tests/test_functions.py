from datetime import UTC, date, datetime
from fractions import Fraction
from random import Random

import pytest

from tests.builders import make_df
from tests.compare import rows_of
from wattledger.functions import dates, json_values, labels, numbers
from wattledger.functions.sql import literal
from wattledger.settings import SheetLayout


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column `x` maps each input to its expected value."""

    def assert_expression(expression, cases, data_type="string"):
        input_df = make_df(spark, f"x {data_type}", [(value,) for value in cases])
        results = [
            row["y"] for row in rows_of(input_df.selectExpr(f"{expression} AS y"))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_expression


def test_literal_escapes_quotes_backslashes_and_variables(spark):
    texts = ["it's", "back\\slash\\", "${spark.master}", "a\nb", "100%_", "要点検", '"']
    assert spark.sql(f"SELECT {literal(texts)}").first()[0] == texts


def test_parse_double_accepts_only_finite_decimals(check):
    valid_cases = {
        "12": 12.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "",
        "$5",
        "1,250",
        "7d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "5\n",
        "−5",
        ".",
        None,
    ]
    check(numbers.parse_double("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_bigint_truncates_toward_zero_without_precision_loss(check):
    check(
        numbers.parse_bigint("x"),
        {
            "1.0": 1,
            "2.7": 2,
            "-2.7": -2,
            "1e2": 100,
            "1e-999999999": 0,
            " 9007199254740993 ": 9007199254740993,
            "9223372036854775807.9": 2**63 - 1,
            "-9223372036854775808": -(2**63),
            "9223372036854775808": None,
            "1e999": None,
            "all": None,
            None: None,
        },
    )


def test_rounded_ratio_rounds_half_to_even(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(60)
        for denominator in (0, 3, 8, 40, 200, 1600)
    ]
    results = make_df(spark, "a bigint, b bigint", pairs).selectExpr(
        numbers.rounded_ratio("a", "b", 2)
    )
    expected = [float(round(Fraction(a, b), 2)) if b else 0.0 for a, b in pairs]
    assert [row[0] for row in results.collect()] == expected


def test_parse_title_date(check):
    check(
        dates.parse_title_date("x", SheetLayout().title_dates),
        {
            "Price 1-15-2025": date(2025, 1, 15),
            "2.1.25": date(2025, 2, 1),
            "Before 12/16/24": date(2024, 10, 1),
            "Until 12/16/24": date(2024, 12, 16),
            "1/2/68": date(2068, 1, 2),
            "1/2/69": date(1969, 1, 2),
            "1/2/1950": date(1950, 1, 2),
            "6.1.25 (was 7/1/25)": date(2025, 7, 1),
            "2/30/25 or 4-1-25": date(2025, 4, 1),
            **dict.fromkeys(
                ["2/30/25 to 5/1/25", "v1.2.25", "é1/2/25", "1/2/25_", "2025-04-20"]
            ),
            **dict.fromkeys(
                ["1/2/202", "1/2/0000", "١/٢/٢٥", "𠀀1/2/25", "1/2/25𠀀", "Notes"]
            ),
        },
    )


def test_parse_title_date_without_overrides(check):
    check(dates.parse_title_date("x", {}), {"Before 12/16/24": date(2024, 12, 16)})


def test_parse_iso_timestamp_formats(check):
    equivalent_inputs = [
        "2024-07-01T03:30:00Z",
        "2024-07-01T03:30:00",
        "2024-07-01T09:00:00+05:30",
    ]
    equivalent_inputs += [
        "2024-07-01T03:30:00.0000000Z",
        "2024-07-01T03:30Z",
        "20240630T223000-0500",
    ]
    invalid_inputs = [
        "2024-02-30T00:00:00Z",
        "2024-07-01T25:00:00Z",
        "2024",
        "03:30",
        "now",
        "",
        None,
    ]
    check(
        dates.parse_iso_timestamp("x"),
        {
            **dict.fromkeys(equivalent_inputs, datetime(2024, 7, 1, 3, 30, tzinfo=UTC)),
            "2024-07-01T03Z": datetime(2024, 7, 1, 3, tzinfo=UTC),
            "2024-07-01T03:30:00,25Z": datetime(
                2024, 7, 1, 3, 30, 0, 250_000, tzinfo=UTC
            ),
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_epoch_millis_are_floored_and_null_when_out_of_range(check):
    check(
        dates.format_timestamp(
            dates.epoch_millis_to_timestamp("x"), dates.ISO_SECONDS_UTC
        ),
        {
            1640995200999.9: "2022-01-01T00:00:00Z",
            -0.5: "1969-12-31T23:59:59Z",
            -62135596800000.0: "0001-01-01T00:00:00Z",
            -62135596800001.0: None,
            253402300799999.0: "9999-12-31T23:59:59Z",
            1e300: None,
        },
        "double",
    )


def test_consecutive_months_merge_into_one_range():
    ranges = dates.merge_month_ranges([(2025, 1), (2024, 8), (2024, 12)])
    assert [(start.date(), end.date()) for start, end in ranges] == [
        (date(2024, 8, 1), date(2024, 9, 1)),
        (date(2024, 12, 1), date(2025, 2, 1)),
    ]


def test_format_currency_matches_python_float_rounding(check):
    rng = Random(1)
    amounts = [125000.5, -1234.5, 0.0, 0.125, 0.375, 2.675, 0.005, -0.001, 999.995]
    amounts += [rng.randrange(-(10**9), 10**9) / 200 for _ in range(500)]
    check(
        labels.format_currency("x"),
        {amount: f"${amount:,.2f}" for amount in amounts},
        "double",
    )


def test_plain_text_handles_wrapped_scalar_and_rich_text_values(check):
    check(
        json_values.plain_text(json_values.unwrap_value("parse_json(x)")),
        {
            '{"value": "text"}': "text",
            '"bare"': "bare",
            '{"value": 12}': "12",
            '{"value": 12.0}': "12.0",
            '{"value": {"#text": "rich", "BR": [null]}}': "rich",
            '{"value": {"BR": []}}': "",
            '{"value": "{\\"#text\\": 1}"}': '{"#text": 1}',
            '{"#text": "no wrapper"}': None,
            '{"value": null}': None,
        },
    )


def test_claim_names(check):
    name_expr = labels.claim_name("x", "'Mesa'", "string(NULL)")
    check(name_expr, {"7": "Mesa -  ", "0": "", "": "", None: "", "0.0": "Mesa -  "})
