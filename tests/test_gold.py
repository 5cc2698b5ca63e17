"""Tests for the gold tables against manually calculated metrics."""

from datetime import datetime

import pytest
from orderlake.operators.latest import latest_orders
from orderlake.operators.marts import customer_metrics
from tests.build import make_order, make_silver_df
from tests.helpers import rows

EVENING = datetime(2025, 5, 1, 22)

SILVER_ROWS = [
    make_order(1, "O1", order_amount=1.005),
    make_order(2, "O2", order_amount=2.0, order_date=EVENING),
    make_order(3, "O2", day=2, order_amount=2.0, order_date=EVENING),
    make_order(4, "O3", order_amount=-4.0, _dq_amount_valid=False, region="SOUTH"),
    make_order(5, "O4", customer_id="C2", order_amount=50.0),
    make_order(
        6, "O4", day=2, customer_id="C2", order_status="CANCELLED", region="WEST"
    ),
    make_order(7, "O4", day=3, customer_id="C2", order_amount=50.0, order_date=EVENING),
    make_order(8, "O5", day=2, customer_id="C2", order_status="PENDING", region="EAST"),
    make_order(9, "O6", customer_id="C3", order_date=None, region=None),
    make_order(
        10,
        "O7",
        customer_id="C3",
        order_date=None,
        order_amount=None,
        _dq_amount_valid=False,
    ),
]


def test_valid_only_excludes_invalid_amounts_from_lifetime_revenue(spark):
    metrics_df = customer_metrics(
        latest_orders(make_silver_df(spark, *SILVER_ROWS)), valid_only=True
    )
    assert rows(metrics_df, "customer_id", "total_lifetime_revenue")[0] == ("C1", 3.01)
