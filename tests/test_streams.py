"""Test stream recovery from a failure between writing a micro-batch and committing it.

The customer records and the corrupt file are synthetic test data.
"""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from orderlake.operators.cleaning import clean_orders
from orderlake.operators.history import OPEN_END
from orderlake.plans.incremental import (
    AttributeHistory,
    CurrentOrders,
    DailyRevenue,
    OrderActivity,
)
from orderlake.queries.history import KEY, TRACKED
from orderlake.schemas import (
    BRONZE_ORDERS,
    CUSTOMER,
    CUSTOMER_DIMENSION,
    CUSTOMER_UPDATES,
)
from orderlake.streaming.appends import (
    build_cleaning_writers,
    build_enrichment_writer,
    build_deduplication_writer,
)
from orderlake.streaming.runner import read_stream, run_available_now
from orderlake.streaming.updates import WindowMetrics, build_update_writer
from tests.build import make_df, may_date, make_order, make_silver_df, write_table
from tests.helpers import remove_last_commit, rows

INITIAL_ORDERS = [make_order(1, "O1"), make_order(2, "O2"), make_order(3, None)]
LATER_ORDERS = [
    make_order(1, "O1"),
    make_order(4, "O2", day=2, order_status="CANCELLED"),
]


class StreamHarness:
    """Provide a file source stream (`rows`) and the output and checkpoint paths for a job reading it."""

    def __init__(self, spark, base_dir, schema=BRONZE_ORDERS):
        self._inbox = base_dir / "inbox"
        self._schema = schema
        self._inbox.mkdir()
        self.rows = read_stream(spark, str(self._inbox), schema)
        self.output = str(base_dir / "output")
        self.progress = str(base_dir / "progress")

    def deliver(self, records, *writers):
        write_table(
            self._inbox, str(len(list(self._inbox.iterdir()))), records, self._schema
        )
        run_available_now(*writers)

    def deliver_and_repeat_the_last(self, batches, *writers):
        for records in batches:
            self.deliver(records, *writers)
        remove_last_commit(self.progress)
        run_available_now(*writers)


@pytest.fixture
def drill(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_routes_each_row_to_clean_table_or_quarantine_exactly_once(
    spark, drill, tmp_path
):
    quarantine_path = str(tmp_path / "quarantine")
    writers = build_cleaning_writers(
        drill.rows, drill.output, quarantine_path, drill.progress
    )
    drill.deliver_and_repeat_the_last([INITIAL_ORDERS, LATER_ORDERS], *writers)

    assert rows(spark.read.parquet(drill.output), "seq") == [(1,), (1,), (2,), (4,)]
    assert rows(spark.read.parquet(quarantine_path), "seq", "reason") == [
        (3, "MISSING_ORDER_ID")
    ]


def test_deduplicates_across_batches_without_dropping_late_data(spark, drill):
    reingested_order = make_order(5, "O1") | {"_ingestion_date": may_date(9)}
    batches = [
        [make_order(1, "O1"), reingested_order],
        [make_order(6, "O1"), make_order(7, "O1", order_amount=11.0)],
    ]
    drill.deliver_and_repeat_the_last(
        batches, build_deduplication_writer(drill.rows, drill.output, drill.progress)
    )
    deduplicated_rows = rows(
        spark.read.parquet(drill.output), "_ingestion_date", "order_amount"
    )
    assert deduplicated_rows == [
        (may_date(1), 10.0),
        (may_date(1), 11.0),
        (may_date(9), 10.0),
    ]


def test_deduplication_does_not_read_unaffected_date_partitions(spark, drill, tmp_path):
    writer = build_deduplication_writer(drill.rows, drill.output, drill.progress)
    drill.deliver([make_order(1, "O1")], writer)
    for path in (tmp_path / "output").rglob("*.parquet"):
        path.write_text("damaged on purpose")
    drill.deliver([make_order(2, "O1", day=2)], writer)
    assert spark.read.parquet(f"{drill.output}/_ingestion_date=2025-05-02").count() == 1


def test_enrichment_does_not_drop_or_duplicate_orders(spark, drill):
    current_versions = [
        ("C1", "Ada", city, "home", date(year, 1, 1), OPEN_END, True)
        for city, year in (("Oslo", 2020), ("Lund", 2024))
    ]
    dimension_df = make_df(spark, current_versions, CUSTOMER_DIMENSION)
    drill.deliver_and_repeat_the_last(
        [[make_order(1, "O1")], [make_order(2, "O2", customer_id="C9")]],
        build_enrichment_writer(drill.rows, dimension_df, drill.output, drill.progress),
    )
    enriched_rows = rows(spark.read.parquet(drill.output), "seq", "matched", "city")
    assert enriched_rows == [(1, True, "Lund"), (2, False, None)]


def test_replayed_batch_is_not_double_counted(spark, drill):
    orders = OrderActivity(spark, drill.output)
    writer = build_update_writer(clean_orders(drill.rows), orders, drill.progress)
    drill.deliver_and_repeat_the_last([INITIAL_ORDERS, LATER_ORDERS], writer)
    assert rows(orders.read(), "order_id", "seq", "rows_seen") == [
        ("O1", 1, 2),
        ("O2", 4, 2),
    ]


def test_stream_updates_batch_loaded_table_and_retracts_revenue_once(spark, drill):
    revenue = DailyRevenue(spark, drill.output)
    revenue.apply(
        clean_orders(
            make_df(spark, [*INITIAL_ORDERS, make_order(9, "OLD")], BRONZE_ORDERS)
        )
    )
    writer = build_update_writer(clean_orders(drill.rows), revenue, drill.progress)
    drill.deliver_and_repeat_the_last([LATER_ORDERS], writer)
    assert rows(revenue.read()) == [(may_date(1), "NORTH", 20.0, 2, 10.0)]


def test_stream_upserts_into_seeded_table(spark, drill):
    orders = CurrentOrders(spark, drill.output)
    orders.seed(make_silver_df(spark, make_order(9, "OLD")))
    drill.deliver(
        INITIAL_ORDERS,
        build_update_writer(clean_orders(drill.rows), orders, drill.progress),
    )
    assert rows(orders.read(), "order_id") == [("O1",), ("O2",), ("OLD",)]


def test_stream_with_lost_checkpoint_cannot_overwrite_table(spark, drill):
    orders = OrderActivity(spark, drill.output)
    drill.deliver(
        INITIAL_ORDERS,
        build_update_writer(clean_orders(drill.rows), orders, drill.progress),
    )
    with pytest.raises(StreamingQueryException, match="is fed by stream"):
        drill.deliver(
            LATER_ORDERS,
            build_update_writer(clean_orders(drill.rows), orders, f"{drill.progress}2"),
        )
    assert rows(orders.read(), "seq", "rows_seen") == [(1, 1), (2, 1)]


def test_open_windows_keep_counting_after_restart(spark, drill):
    metrics = WindowMetrics(spark, drill.output)
    writer = build_update_writer(drill.rows, metrics, drill.progress)
    drill.deliver_and_repeat_the_last([INITIAL_ORDERS, LATER_ORDERS], writer)

    assert rows(metrics.read(), "window_start", "row_count", "critical") == [
        (datetime(2025, 5, day, hour), count, day == 1)
        for day, count in ((1, 4), (2, 1))
        for hour in (0, 6, 12, 18)
    ]


def test_window_metrics_are_independent_of_batch_size_and_file_order(spark, tmp_path):
    for day in (20, 1, 9):
        write_table(
            tmp_path / "inbox", str(day), [make_order(day, "O1", day)], BRONZE_ORDERS
        )
    rows_by_version = {}
    for batch_bytes in (1, 10**9):
        stream_df = read_stream(
            spark, f"{tmp_path}/inbox", BRONZE_ORDERS, batch_bytes=batch_bytes
        )
        metrics = WindowMetrics(spark, f"{tmp_path}/metrics{batch_bytes}")
        run_available_now(
            build_update_writer(stream_df, metrics, f"{tmp_path}/progress{batch_bytes}")
        )
        rows_by_version[metrics.table.last_version().number] = rows(metrics.read())
    assert rows_by_version[0] == rows_by_version[2] and len(rows_by_version[0]) == 12


def test_backdated_update_turns_previous_noop_update_into_new_version(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CUSTOMER_UPDATES)
    history = AttributeHistory(spark, harness.output, CUSTOMER, KEY, TRACKED)
    writer = build_update_writer(harness.rows, history, harness.progress)
    columns = ["valid_from", "valid_to", "city", "is_current"]

    harness.deliver(
        [(day, "C1", "Ada", "Lund", None, may_date(day)) for day in (1, 9)], writer
    )
    assert rows(history.read(), *columns) == [(may_date(1), OPEN_END, "Lund", True)]

    harness.deliver_and_repeat_the_last(
        [[(10, "C1", "Ada", "Oslo", None, may_date(5))]], writer
    )
    assert rows(history.read(), *columns) == [
        (may_date(1), may_date(5), "Lund", False),
        (may_date(5), may_date(9), "Oslo", False),
        (may_date(9), OPEN_END, "Lund", True),
    ]
