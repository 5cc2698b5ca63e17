"""Tests for column expressions and scalar helpers. Malformed strings are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from orderlake.functions.dates import as_date, as_time, is_in_dates
from orderlake.functions.numbers import average_money, spread, to_money
from orderlake.functions.order_rules import has_valid_amount
from orderlake.functions.text import (
    normalise_for_matching,
    parse_plain_number,
    standardise_code,
)
from tests.build import make_df, may_date

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each input value in column `x`."""

    def check_cases(expression, data_type, cases):
        input_df = make_df(spark, [(value,) for value in cases], f"x {data_type}")
        assert [row[0] for row in input_df.select(expression).collect()] == list(
            cases.values()
        )

    return check_cases


def test_to_money_rounds_using_shortest_decimal_representation(check):
    cases = {
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        2.675: Decimal("2.68"),
        0.004: Decimal("0.00"),
        1e20: Decimal(10**20),
        **dict.fromkeys([None, NAN, INFINITY, -INFINITY]),
    }
    check(to_money("x"), "double", cases)


def test_average_money_rounds_once_half_away_from_zero(check):
    cases = {0.05: Decimal("0.03"), -0.05: Decimal("-0.03"), 0.04: Decimal("0.02")}
    check(average_money(to_money("x"), F.lit(2)), "double", cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_average_money_preserves_precision_for_large_amounts(check, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = {
        1e17: Decimal("33333333333333333.33"),
        2e20: Decimal("66666666666666666666.67"),
        -1e20: Decimal("-33333333333333333333.33"),
        1e39: None,
    }
    check(average_money(to_money("x"), F.lit(3).cast("long")), "double", cases)


def test_spread_of_constant_values_is_exactly_zero(spark):
    constant_df = spark.range(1000, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert constant_df.agg(spread("x")).first()[0] == 0.0
    assert constant_df.limit(1).agg(spread("x")).first()[0] is None


def test_only_positive_amounts_are_valid(check):
    cases = {
        0.001: True,
        INFINITY: True,
        0.0: False,
        -3.0: False,
        NAN: False,
        None: False,
    }
    check(has_valid_amount("x"), "double", cases)


def test_standardise_code_trims_spaces_but_keeps_other_whitespace(check):
    cases = {
        " forêt ": "FORÊT",
        "a\t": "A\t",
        "a\u00a0": "A\u00a0",
        "maß": "MASS",
        "  ": None,
    }
    check(standardise_code("x"), "string", cases)


def test_normalise_for_matching_removes_all_whitespace(check):
    check(normalise_for_matching("x"), "string", {"\tc 1\u00a0": "C1", None: None})


def test_parse_plain_number_accepts_only_plain_decimal_strings(check):
    invalid_cases = dict.fromkeys(
        ["NaN", "1e3", "+1", "1,50", "$3", "1.", ".5", "4\n", "", None]
    )
    check(
        parse_plain_number("x"),
        "string",
        {" -12.50 ": -12.5, "7": 7.0, **invalid_cases},
    )


@pytest.mark.parametrize(
    "value", ["2025-13-01", "20250501", "2025-5-1", datetime(2025, 5, 1), None]
)
def test_as_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        as_date(value)


def test_timezone_aware_run_time_is_converted_to_utc():
    aware_time = datetime(2025, 5, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert (
        as_time(aware_time)
        == as_time("2025-04-30 23:00:00")
        == datetime(2025, 4, 30, 23)
    )
    assert as_date("2025-05-01") == date(2025, 5, 1)


def test_is_in_dates_matches_only_listed_dates(check):
    days = [may_date(5), may_date(1), may_date(2)]
    check(
        is_in_dates("x", days),
        "date",
        {may_date(day): may_date(day) in days for day in range(1, 7)},
    )
