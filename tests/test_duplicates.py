"""Tests for the duplicate order ID report, with and without hot keys."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.operators.skew import HotKeys
from orderlake.quality.monitors import find_duplicate_orders
from orderlake.schemas import ORDER_FEED
from tests.build import make_bronze_df, make_order
from tests.helpers import rows

FIRST, SECOND = (datetime(2025, 5, day, 23) for day in (1, 2))


@pytest.mark.parametrize(
    "pieces", [{}, {0: 2}], ids=["no id is hot", "every id is hot"]
)
def test_nulls_nans_and_signed_zeros_each_count_as_one_version(
    spark, monkeypatch, pieces
):
    monkeypatch.setattr(HotKeys, "find", lambda *_: HotKeys(F.lit(0), pieces))
    null_fields = dict.fromkeys(ORDER_FEED.names[1:])
    bronze_df = make_bronze_df(
        spark,
        *(make_order(day, None, day, **null_fields) for day in (1, 2, 2)),
        *[make_order(3, "", order_amount=float("nan"))] * 2,
        make_order(4, "O1", order_amount=-0.0),
        make_order(5, "O1", order_amount=-0.0, region="SOUTH"),
        make_order(6, "O1", order_amount=0.0),
        make_order(7, "O1 "),
        make_order(8, "O2", region=None),
        make_order(9, "O2", region=""),
    )
    assert rows(find_duplicate_orders(bronze_df)) == [
        (None, 3, 1, 2, FIRST, SECOND, "RESENT"),
        ("", 2, 1, 1, FIRST, FIRST, "RESENT"),
        ("O1", 3, 2, 1, FIRST, FIRST, "CONFLICTING"),
        ("O2", 2, 2, 1, FIRST, FIRST, "CONFLICTING"),
    ]
    assert rows(find_duplicate_orders(make_bronze_df(spark))) == []


@pytest.mark.parametrize("hot_id", [None, "HOT"])
def test_hot_key_is_aggregated_separately(spark, capsys, hot_id):
    skewed_orders = (
        make_order(seq, hot_id, order_amount=float(seq % 1000)) for seq in range(5000)
    )
    report_df = find_duplicate_orders(
        make_bronze_df(spark, *skewed_orders, *[make_order(5000, "O1")] * 2)
    )
    report_df.explain()
    assert "Expand" in capsys.readouterr().out
    assert rows(report_df) == [
        (hot_id, 5000, 1000, 1, FIRST, FIRST, "CONFLICTING"),
        ("O1", 2, 1, 1, FIRST, FIRST, "RESENT"),
    ]
