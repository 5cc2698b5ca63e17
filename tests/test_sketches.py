"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from orderlake.quality.sketches import QUANTILES
from orderlake.queries import quality
from orderlake.queries.shared_sql import ORDERS
from tests.helpers import rows, run_sql

ID_COLUMNS = ["order_id", "customer_id", "product_id"]
FROM_PARSED_ROWS_SQL = "FROM bronze_orders WHERE _corrupt_record IS NULL"


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = {
        (period, column): (non_null_count, pytest.approx(distinct_count, rel=0.05))
        for column in ID_COLUMNS
        for period, non_null_count, distinct_count in rows(
            run_sql(
                f"""SELECT period, count({column}), count(DISTINCT {column}) FROM (
                    SELECT *, unnest([strftime(_ingestion_date, '%Y-%m'), 'ALL']) AS period
                    {FROM_PARSED_ROWS_SQL}) GROUP BY period""",
                data_dir,
            )
        )
    }
    actual = rows(quality.approx_column_cardinality(spark, data_dir))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_daily_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT _ingestion_date, list(order_amount ORDER BY order_amount)
              {FROM_PARSED_ROWS_SQL} AND isfinite(order_amount) GROUP BY ALL"""
    actual = rows(quality.approx_amount_quantiles(spark, data_dir))
    for (day, amounts), row in zip(rows(run_sql(sql, data_dir)), actual, strict=True):
        assert row[:2] == (day, len(amounts))
        assert list(row[2:]) == sorted(row[2:])
        tolerance = 0.002 * len(amounts) + 1
        for quantile, estimate in zip(QUANTILES.values(), row[2:], strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_rolling_customer_counts_are_within_five_percent(spark, data_dir):
    sql = f"""WITH {ORDERS} SELECT order_date::DATE, region, list(customer_id)
              FROM orders WHERE order_date IS NOT NULL GROUP BY ALL"""
    daily_customers = {
        (day, region): ids for day, region, ids in rows(run_sql(sql, data_dir))
    }

    def count_active(day, region, window_days):
        daily_ids = (
            daily_customers.get((day - timedelta(offset), region), [])
            for offset in range(window_days)
        )
        return pytest.approx(len(set().union(*daily_ids)), rel=0.05)

    actual = {
        row[:2]: row[2:]
        for row in rows(quality.approx_active_customers(spark, data_dir))
    }
    assert actual == {
        k: (len(ids), count_active(*k, 7), count_active(*k, 28))
        for k, ids in daily_customers.items()
    }


def test_hot_keys_match_exact_counts(spark, data_dir):
    bronze_table = run_sql("FROM bronze_orders", data_dir)
    expected = {}
    for column in ID_COLUMNS:
        for value, count in Counter(
            bronze_table[column].drop_null().to_pylist()
        ).items():
            if count >= 0.0025 * len(bronze_table):
                expected[column, value] = (count, len(bronze_table))
    assert {
        row[:2]: row[2:] for row in rows(quality.approx_hot_keys(spark, data_dir))
    } == expected
