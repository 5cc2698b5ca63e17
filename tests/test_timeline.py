"""Test timeline operators on heavily overlapping histories against a brute-force daily lookup."""

import random

import pytest
from pyspark.sql import functions as F

from orderlake.operators.timeline import as_of_join, audit_history, repair_history
from tests.build import make_df, may_date
from tests.helpers import rows

KEYS = range(40)
DAYS = [may_date(day) for day in range(1, 32)]


@pytest.fixture(scope="module")
def versions():
    rng = random.Random(3)
    return [
        (key, rng.choice(DAYS), rng.choice(DAYS), rng.choice(["a", "b", None]), False)
        for key in KEYS
        for _ in range(key)
    ]


@pytest.fixture(scope="module")
def dimension(spark, versions):
    schema = "id int, valid_from date, valid_to date, city string, is_current boolean"
    return make_df(spark, versions, schema)


def get_city_by_key_and_day(versions):
    """Map (key, day) to the effective city for every day covered by a version."""
    versions_by_priority = sorted(
        versions, key=lambda row: (row[1], row[2], row[3] or "")
    )
    return {
        (key, day): city
        for key, valid_from, valid_to, city, *_ in versions_by_priority
        for day in DAYS
        if valid_from <= day < valid_to
    }


def test_as_of_join_matches_version_valid_on_fact_date(spark, versions, dimension):
    fact_rows = [(key, day) for key in KEYS for day in [None, *DAYS]]
    joined_df = as_of_join(
        make_df(spark, fact_rows, "id int, day date"), "day", dimension, "id", ["city"]
    )

    city_lookup = get_city_by_key_and_day(versions)
    expected_rows = [
        (*fact, fact in city_lookup, city_lookup.get(fact)) for fact in fact_rows
    ]
    assert rows(joined_df, "id", "day", "matched", "city") == expected_rows


def test_repair_history_preserves_daily_values_and_is_idempotent(versions, dimension):
    repaired_df = repair_history(dimension, "id", ["city"])
    repaired_rows = rows(repaired_df, "id", "valid_from", "valid_to", "city")

    assert get_city_by_key_and_day(repaired_rows) == get_city_by_key_and_day(versions)
    interval_ends = {(key, valid_to, city) for key, _, valid_to, city in repaired_rows}
    assert not any(
        (key, valid_from, city) in interval_ends
        for key, valid_from, _, city in repaired_rows
    )
    assert (
        audit_history(repaired_df, "id")
        .where("overlap_rows + inverted_rows > 0")
        .isEmpty()
    )
    assert rows(repair_history(repaired_df, "id", ["city"])) == rows(repaired_df)


def test_repair_history_flattens_deeply_nested_intervals(spark):
    depth, level = 15_000, F.col("level").cast("int")
    nested_df = (
        spark.range(depth)
        .toDF("level")
        .select(
            F.lit(1).alias("id"),
            "level",
            F.date_from_unix_date(level - depth).alias("valid_from"),
            F.date_from_unix_date(depth - level).alias("valid_to"),
        )
    )
    effective_levels = [
        level
        for _, level in rows(
            repair_history(nested_df, "id", ["level"]), "valid_from", "level"
        )
    ]
    assert effective_levels == [*range(depth), *reversed(range(depth - 1))]
