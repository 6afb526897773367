"""Tests for text parsing and exact arithmetic column functions."""

import calendar
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, lit, struct

from fieldcost.functions.money import (
    exact_difference,
    parse_money,
    prorate,
    round_money,
    sum_money,
    round_sum_to_penny,
)
from fieldcost.functions.pay_periods import pay_month, pay_period_end, pay_period_start
from fieldcost.functions.text import WHITE_SPACE, fingerprint, strip
from fieldcost.functions.times import parse_time, rounded_hours, seconds_between


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(schema, rows, expression):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    zwsp = "\N{ZERO WIDTH SPACE}"
    texts = [f"{WHITE_SPACE}a \t b{WHITE_SPACE}", WHITE_SPACE, f"{zwsp}é", None]
    assert evaluate("t string", texts, strip("t")) == ["a \t b", "", f"{zwsp}é", None]


def test_fingerprint_distinguishes_null_empty_and_shifted_values(evaluate):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("", ""),
        ("a", None),
    ]
    fingerprints = evaluate(
        "x string, y string", rows, struct(*fingerprint(["x", "y"]))
    )
    assert fingerprints[0] == fingerprints[-1]
    assert len(set(fingerprints)) == len(rows) - 1


def test_parse_time_parses_day_first_formats_or_returns_null(evaluate):
    valid = {
        "06/10/2025 07:30": "2025-10-06 07:30:00",
        f"{WHITE_SPACE}6/1/2025 7:30:15{WHITE_SPACE}": "2025-01-06 07:30:15",
        "29/02/2024": "2024-02-29 00:00:00",
        "30/03/2025 01:30": "2025-03-30 01:30:00",
        "1/1/0001": "0001-01-01 00:00:00",
    }
    invalid = [
        *[
            "29/02/2025",
            "13/13/2025",
            "1/1/0000",
            "1/1/25",
            "2025-01-01",
            "1/1/2025 7",
            "1/1/2025 7:5",
        ],
        *[
            "1/1/2025 24:00",
            "1/1/2025 7:60",
            "1/1/2025 7:30:60",
            "1/1/2025  7:30",
            "1/1/2025 7:30Z",
        ],
        *["1/1/2025\nx", "١/١/٢٠٢٥", "", None],
    ]
    actual = evaluate("t string", [*valid, *invalid], parse_time("t").cast("string"))
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_seconds_between_ignores_dst_transitions(evaluate):
    dst_intervals = [
        ("30/03/2025 00:30", "30/03/2025 02:30"),
        ("26/10/2025 02:30", "26/10/2025 00:30"),
    ]
    seconds = seconds_between(parse_time("a"), parse_time("b"))
    assert evaluate("a string, b string", dst_intervals, seconds) == [7200, -7200]


def test_rounded_hours_rounds_half_to_even(evaluate):
    assert evaluate("s long", [18, 54, -54, 5700], rounded_hours(col("s"))) == [
        0,
        0.02,
        -0.02,
        1.58,
    ]


def test_parse_money_keeps_only_digits_decimal_points_and_minus_signs(evaluate):
    valid = {
        "£1,234.50": 1234.5,
        "(50.00)": 50,
        "-£5": -5,
        ".5": 0.5,
        "90.": 90,
        "1.234,56": 1.23456,
        "1e3": 13,
    }
    invalid = ["", "POA", "1.2.3", "12-3", "-", ".", "--1", "NaN", None]
    actual = evaluate("t string", [*valid, *invalid], parse_money("t"))
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_round_money_matches_decimal_rounding(evaluate):
    amounts = [1.005, 1.015, 2.675, -1.015, 7.499, 0.005000001, 1e22]
    assert evaluate("a double", amounts, round_money("a")) == [
        1.0,
        1.02,
        2.68,
        -1.02,
        7.5,
        0.01,
        1e22,
    ]


def test_prorate_matches_rational_arithmetic(evaluate):
    rng = random.Random(1)
    cases = [
        (
            rng.randint(-(10**8), 10**8) / 10 ** rng.choice([2, 3, 5]),
            rng.randint(-3, 9) * 600,
            denominator,
        )
        for denominator in [1200, 2400, 3600, 7, 86_400_000]
        for _ in range(1000)
    ]
    expected = [
        float(round(Fraction(str(amount)) * numerator / denominator, 2))
        for amount, numerator, denominator in cases
    ]
    assert (
        evaluate("a double, p long, w long", cases, prorate("a", "p", "w")) == expected
    )


def test_exact_difference_matches_decimal_subtraction(evaluate):
    pairs = [(0.3, 0.1), (1.23456, 0.1), (1100.1, 1100.1), (1e22, 1.001)]
    assert evaluate("a double, b double", pairs, exact_difference("a", "b")) == [
        0.2,
        1.13456,
        0,
        1e22,
    ]


def test_money_functions_normalize_negative_zero(evaluate):
    amounts = array(
        round_money("a"), round_sum_to_penny(col("a")), parse_money(lit("-0"))
    )
    assert repr(evaluate("a double", [-0.001], amounts)) == "[[0.0, 0.0, 0.0]]"


def test_sum_money_does_not_accumulate_floating_point_error(spark):
    assert spark.range(1_000_000).agg(sum_money(lit(0.07))).first()[0] == 70_000


def test_pay_periods_match_reference_implementation(evaluate):
    def get_closing_monday(year, month):
        latest_end = date(year, month, calendar.monthrange(year, month)[1] - 2)
        return latest_end - timedelta(latest_end.weekday())

    period_ends = [
        get_closing_monday(year, month)
        for year in range(2020, 2032)
        for month in range(1, 13)
    ]
    expected = {
        prev_end + timedelta(offset): (f"{end:%Y-%m}", prev_end + timedelta(1), end)
        for prev_end, end in zip(period_ends, period_ends[1:])
        for offset in range(1, (end - prev_end).days + 1)
    }
    period = struct(pay_month("d"), pay_period_start("d"), pay_period_end("d"))
    assert evaluate("d date", list(expected), period) == list(expected.values())
