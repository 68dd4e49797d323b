"""Tests for column functions against Python reference results. Malformed inputs are synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import rows
from tests.tables import BASE_LINES, make_dataframe, make_line, utc
from tillbook.functions import calendar, parsing
from tillbook.functions.money import QUANTITY_BASE, revenue_sum
from tillbook.functions.numbers import rounded_ratio
from tillbook.operators.lines import with_calendar, with_processed_at


def evaluate(spark, values, data_type, column_fn) -> list:
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in rows(input_df.select(column_fn(col("value"))))]


def test_parse_whole_number_truncates_and_preserves_64_bit_precision(spark):
    expected = {
        "12.75": 12,
        "-12.75": -12,
        " +7. ": 7,
        ".5": 0,
        ".99999999999999999999": 0,
        "0.99999999999999999999": 0,
        "1.2e3": 1200,
        "-1.9999999999999999999999e1": -19,
        ".99999999999999999999999e0": 0,
        "1e-999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e999999999": None,
        "12L": None,
    }
    assert evaluate(spark, expected, "string", parsing.parse_whole_number) == [
        *expected.values()
    ]


def test_parses_only_valid_timestamps_in_supported_formats(spark):
    expected = {
        "2012-02-29 23:59:59": datetime(2012, 2, 29, 23, 59, 59),
        "3/13/2011 0:30": datetime(2011, 3, 13, 0, 30),
        "2011-02-29 00:00:00": None,
        "2011-01-01 24:00:00": None,
        "2011-01-01 23:59:60": None,
        "0000-01-01 00:00:00": None,
        "2011-01-01 00:00:00.5": None,
        "2011-01-01 00:00:00\n": None,
        "1/2/11 3:04": None,
    }

    def parse(text):
        return parsing.parse_utc_time(text, *parsing.TIME_PATTERNS)

    assert evaluate(spark, expected, "string", parse) == [*expected.values()]


def test_parse_json_requires_exactly_one_valid_value(spark):
    malformed = [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1} {"a": 2}',
        '{"a": 1}, {}',
        "{a: 1}",
    ]
    texts = ['{"a": 1}', '{"a": 2, "a": 1}', *malformed]
    schema = "struct<a: int>"
    parsed = evaluate(
        spark, texts, "string", lambda text: parsing.parse_json(text, schema)
    )
    assert parsed == [{"a": 1}, {"a": 1}] + [None] * len(malformed)


def test_rounded_ratio_rounds_once_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("10049999.99"), 10**7),
    ]
    for _ in range(500):
        pairs.append((Decimal(rng.randint(-(10**9), 10**9)) / 100, rng.randint(1, 8)))

    def compute_expected_ratio(amount, count):
        cents = abs(Fraction(amount) * 100 / count)
        return math.copysign(math.floor(cents + Fraction(1, 2)), amount) / 100

    input_df = spark.createDataFrame(
        [*pairs, (Decimal(1), 0)], "amount decimal(12,2), n long"
    )
    actual = input_df.select(rounded_ratio(col("amount").cast("double"), "n"))
    assert rows(actual) == [
        *[(compute_expected_ratio(*pair),) for pair in pairs],
        (None,),
    ]


def test_calendar_columns_use_utc_across_year_boundaries_and_before_epoch(spark):
    timestamps = [
        datetime(year, 12, 27) + timedelta(minutes=331 * step)
        for year in (1969, 2008, 2009, 2010)
        for step in range(45)
    ]
    lines = spark.createDataFrame(
        [(utc(str(t)),) for t in timestamps], "invoice_date timestamp"
    )
    assert rows(with_calendar(lines)) == [
        (
            t,
            t.hour,
            t.weekday(),
            f"{t:%A}",
            t.month,
            t.year,
            int(f"{t:%V}"),
            t.date(),
            f"{t:%Y-%m}",
        )
        for t in timestamps
    ]


def test_add_utc_months_clamps_day_and_preserves_time(spark):
    timestamps = [
        utc("2011-01-31 23:30:00.5"),
        utc("2012-01-31 00:10"),
        utc("2011-02-28 12:00"),
    ]
    assert evaluate(
        spark, timestamps, "timestamp", lambda ts: calendar.add_utc_months(ts, 1)
    ) == [
        datetime(2011, 2, 28, 23, 30, 0, 500_000),
        datetime(2012, 2, 29, 0, 10),
        datetime(2011, 3, 28, 12, 0),
    ]


@pytest.mark.parametrize(
    ("scheme", "expected"),
    [
        ("calendar", ["Winter", "Spring", "Summer", "Summer", "Autumn", "Winter"]),
        (
            "planning",
            ["Normal", "Normal", "Slow Season", "Normal", "Peak Season", "Peak Season"],
        ),
        (
            "request",
            ["Normal", "Normal", "Summer", "Summer", "Peak Season", "Peak Season"],
        ),
    ],
)
def test_maps_months_to_seasons(spark, scheme, expected):
    months = [2, 3, 7, 8, 11, 12]
    assert (
        evaluate(spark, months, "int", lambda month: calendar.season(month, scheme))
        == expected
    )


def test_with_processed_at_accepts_fixed_timestamp(seven_lines):
    actual = with_processed_at(seven_lines, datetime(2020, 1, 2, 3))
    assert set(rows(actual.select("processed_at"))) == {(datetime(2020, 1, 2, 3),)}


def test_revenue_sum_and_mean_handle_extreme_quantity(spark):
    extreme_line = make_line("1", "A", "a", 2**62, "2011-01-01", "9.99", 1, "UK")
    lines = make_dataframe(spark, "invoice_lines", [extreme_line, *BASE_LINES])
    actual = lines.agg(
        revenue_sum(lines), rounded_ratio(revenue_sum(lines), F.count("*"))
    ).first()
    assert actual == pytest.approx((2**62 * 9.99, 2**59 * 9.99), rel=1e-12)


def test_revenue_sum_raises_when_cents_overflow_int64(spark):
    large_line = make_line(
        "1", "A", "a", QUANTITY_BASE - 1, "2011-01-01", "99999999.99", 1, "UK"
    )
    lines = make_dataframe(spark, "invoice_lines", [large_line] * 500)
    with pytest.raises(ArithmeticException):
        lines.agg(revenue_sum(lines)).collect()


def test_revenue_sum_is_exact_when_large_sales_and_returns_offset(spark):
    quantities = (2**62 + 1, -(2**62), 3 * QUANTITY_BASE + 5, -3 * QUANTITY_BASE)
    sales = [
        make_line("1", "A", "a", qty, "2011-01-01", "9.99", 1, "UK")
        for qty in quantities
    ]
    lines = make_dataframe(spark, "invoice_lines", sales)
    assert rows(lines.agg(revenue_sum(lines))) == [(59.94,)]


def test_rounded_ratio_handles_extreme_magnitudes(spark):
    pairs = [(3e30, 2.0), (1e-9, 3e-9), (1e300, 3e299), (1.0, 1e-9), (1e30, 0.0)]
    actual = spark.createDataFrame(pairs, "a double, b double").select(
        rounded_ratio("a", "b")
    )
    assert rows(actual) == [(1.5e30,), (0.33,), (3.33,), (1e9,), (None,)]
