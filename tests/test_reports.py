"""Tests for data quality reports against manually calculated results."""

from datetime import datetime
from orderlake.quality.deliveries import detect_resent_files
from orderlake.quality.monitors import find_corrupt_files, find_near_miss_keys
from orderlake.quality.profiles import profile_columns
from orderlake.schemas import LANDING_FILES, LANDING_LINES
from tests.build import HEADER, make_bronze_df, make_df, make_order, make_silver_df
from tests.helpers import assert_rows_equal, rows


def make_orders_with_amounts(spark, *amounts):
    orders = (
        make_order(n, f"O{n}", order_amount=float(amount))
        for n, amount in enumerate(amounts)
    )
    return make_silver_df(spark, *orders)


def test_file_is_flagged_as_resent_only_if_nonempty_with_no_new_lines(spark):
    files = [
        (name, "shop", datetime(2025, 5, day), HEADER)
        for day, name in enumerate("abcd", 1)
    ]
    lines_by_file = {
        "a": ["x", "y", "x"],
        "b": ["y", "x", " "],
        "c": ["y", "z"],
        "d": [""],
    }
    lines = [
        (0, name, text)
        for name, file_lines in lines_by_file.items()
        for text in file_lines
    ]
    report_df = detect_resent_files(
        make_df(spark, files, LANDING_FILES), make_df(spark, lines, LANDING_LINES)
    )
    assert rows(report_df.drop("source_system")) == [
        ("a", 3, 2, 1, False),
        ("b", 2, 0, 2, True),
        ("c", 2, 1, 1, False),
        ("d", 0, 0, 0, False),
    ]


def test_near_miss_keys_differ_only_by_case_or_whitespace(spark):
    reference_df = make_df(
        spark, [("C1",), ("C1",), ("C 2",), ("c2",)], "customer_id string"
    )
    customer_ids = ["C1", "c1", "c1", "C2\t", "C3"]
    orders_df = make_silver_df(
        spark,
        *(make_order(n, "O", customer_id=key) for n, key in enumerate(customer_ids)),
    )
    assert rows(find_near_miss_keys(orders_df, reference_df)) == [
        ("C2\t", 1, "C 2", 2),
        ("c1", 2, "C1", 1),
    ]


def test_profiles_numeric_columns_by_value_and_strings_by_length(spark):
    records = [
        ("a", 1.0),
        ("bcd", 3.0),
        ("a", 5.0),
        ("bcd", float("nan")),
        (None, None),
    ]
    profile_df = profile_columns(
        make_df(spark, records, "code string, size double"), ["code", "size"]
    )
    assert_rows_equal(
        profile_df.drop("min_time", "max_time"),
        [
            ("code", 5, 1, 2, 1.0, 3.0, 2.0, (4 / 3) ** 0.5),
            ("size", 5, 1, 4, 1.0, 5.0, 3.0, 2.0),
        ],
    )


def test_file_with_exactly_five_percent_corrupt_rows_is_not_flagged(spark):
    records = [
        make_order(
            n,
            "O",
            _source_file=f"{row_count}.csv",
            _corrupt_record=None if n else "made up",
        )
        for row_count in (19, 20)
        for n in range(row_count)
    ]
    assert rows(find_corrupt_files(make_bronze_df(spark, *records))) == [("19.csv",)]
