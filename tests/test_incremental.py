"""Tests that incrementally updated tables match a full rebuild."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.operators.latest import CONTENT_RANKING, latest_orders
from orderlake.operators.marts import customer_metrics, daily_revenue
from orderlake.plans.incremental import CurrentOrders, CustomerSummary, DailyRevenue
from orderlake.queries.tables import load
from orderlake.schemas import STRING, LONG, make_fields
from orderlake.sources.keyed_table import KeyedTable, Version
from tests.build import list_data_files, make_df, may_date, make_order, make_silver_df
from tests.helpers import assert_rows_equal, rows

ID_VALUE_SCHEMA = StructType(make_fields(id=LONG, value=STRING))


def test_upserts_and_deletes_are_consistent_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, "id", compact_after=3)
    batches = [
        [(1, "a"), (2, "a")],
        [(2, "b"), (3, "b")],
        [(1, None)],
        [(3, "d")],
        [(1, "e")],
    ]
    expected_state = {}
    for version, batch in enumerate(batches):
        table.upsert(
            Version(version),
            make_df(spark, batch, ID_VALUE_SCHEMA),
            delete_where=F.isnull("value"),
        )
        expected_state |= batch
        assert dict(rows(table.read())) == {
            key: value for key, value in expected_state.items() if value
        }

    assert (tmp_path / "snapshot=3").exists()
    assert rows(table.read(as_of=1)) == [(1, "a"), (2, "b"), (3, "b")]
    assert table.obsolete_folders(keep_versions=3) == []
    assert table.obsolete_folders(keep_versions=2) == [
        f"{tmp_path}/changes={n}" for n in range(4)
    ]


def test_upsert_replaces_row_when_shuffle_partition_count_changes(
    spark, configure, tmp_path
):
    for version, batch in enumerate(
        [[(1, "new")], [(2, "new"), (3, "new")], [(2, "again")]]
    ):
        configure("spark.sql.shuffle.partitions", str(3 + version))
        table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, "id")
        table.upsert(Version(version), make_df(spark, batch, ID_VALUE_SCHEMA))
    assert rows(table.read()) == [(1, "new"), (2, "again"), (3, "new")]


def test_table_supports_relative_path_with_quotes_and_spaces(spark, tmp_path):
    table = KeyedTable(
        spark, os.path.relpath(tmp_path / "it's 100%"), ID_VALUE_SCHEMA, "id"
    )
    table.upsert(Version(0), make_df(spark, [(1, "a")], ID_VALUE_SCHEMA))
    assert rows(table.read()) == [(1, "a")] and list_data_files(tmp_path)


def test_version_can_be_overwritten_when_compaction_is_due(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, "id", compact_after=1)
    for version, key in ((0, 1), (1, 2), (1, 3), (2, 4), (2, 5)):
        table.upsert(Version(version), make_df(spark, [(key, "a")], ID_VALUE_SCHEMA))
    assert rows(table.read(), "id") == [(1,), (3,), (5,)]


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    orders = CurrentOrders(spark, str(tmp_path / "orders"))
    orders.seed(make_silver_df(spark, make_order(1, "O1")))
    make_silver_df(spark, make_order(2, "O1", day=2)).write.parquet(
        str(tmp_path / "batch")
    )
    batch_df = spark.read.parquet(str(tmp_path / "batch"))

    failing_df = batch_df.withColumn(
        "region", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        orders.apply(failing_df)
    assert rows(orders.read(), "seq", "action") == [(1, "KEPT")]

    orders.apply(batch_df)
    assert rows(orders.read(), "seq", "action") == [(2, "UPDATED")]
    with pytest.raises(ValueError, match="already holds orders"):
        orders.seed(batch_df)


def test_version_without_commit_marker_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, "id")
    for version, value in enumerate("ab"):
        table.upsert(Version(version), make_df(spark, [(1, value)], ID_VALUE_SCHEMA))
    (tmp_path / "changes=1" / "_commit").unlink()
    assert (table.last_version().number, rows(table.read())) == (0, [(1, "a")])


def test_incremental_revenue_matches_full_rebuild(spark, awkward_dir, tmp_path):
    silver_df = load(spark, awkward_dir, "silver_orders")
    revenue = DailyRevenue(spark, str(tmp_path))
    for batch_id in range(3):
        revenue.apply(silver_df.where(F.pmod("seq", 3) == batch_id))
    revenue.apply(silver_df)

    assert revenue.orders.table.changes(3).isEmpty()
    assert_rows_equal(
        revenue.read(),
        rows(daily_revenue(latest_orders(silver_df)).drop("_last_updated")),
    )


def test_incremental_customer_summary_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    silver_df = load(spark, awkward_dir, "silver_orders")
    summary = CustomerSummary(spark, str(tmp_path))
    for batch_id in range(2):
        summary.apply(silver_df.where(F.pmod("seq", 2) == batch_id))
    assert_rows_equal(summary.read(), rows(customer_metrics(latest_orders(silver_df))))


def test_recovers_from_failure_between_order_and_aggregate_writes(spark, tmp_path):
    revenue = DailyRevenue(spark, str(tmp_path))
    revenue.apply(make_silver_df(spark, make_order(1, "O1")))
    batch_df = make_silver_df(spark, make_order(2, "O1", order_amount=4.0))
    revenue.orders.write_version(batch_df, Version(1))
    revenue.apply(batch_df)
    assert rows(revenue.read()) == [(may_date(1), "NORTH", 4.0, 1, 4.0)]


def test_cancelled_sale_is_retracted_without_sequence_numbers(spark, tmp_path):
    revenue = DailyRevenue(spark, str(tmp_path), CONTENT_RANKING)
    sales = [make_order(1, "O1"), make_order(2, "O2", region="SOUTH")]
    corrections = [sales[1], make_order(3, "O2", day=2, order_status="CANCELLED")]
    for batch in (sales, corrections):
        revenue.apply(make_silver_df(spark, *batch).drop("seq"))
    assert rows(revenue.read()) == [(may_date(1), "NORTH", 10.0, 1, 10.0)]


def test_reassigned_order_is_retracted_from_previous_customer(spark, tmp_path):
    summary = CustomerSummary(spark, str(tmp_path))
    initial_orders = [
        make_order(1, "O1"),
        make_order(2, "O2", day=2),
        make_order(3, "O3", customer_id="C2"),
    ]
    reassigned_orders = [
        make_order(4, "O1", day=3, customer_id="C3"),
        make_order(5, "O3", day=4, customer_id="C3"),
    ]
    for batch in (initial_orders, reassigned_orders):
        summary.apply(make_silver_df(spark, *batch))

    assert rows(summary.read(), "customer_id", "total_orders", "first_order_date") == [
        ("C1", 1, datetime(2025, 5, 2, 9)),
        ("C3", 2, datetime(2025, 5, 3, 9)),
    ]


def test_summary_repopulates_emptied_date_with_duplicates_nulls_and_empty_batches(
    spark, tmp_path
):
    summary = CustomerSummary(spark, str(tmp_path))
    summary.moments.compact_after = 2
    order_with_nulls = make_order(
        4, "O4", order_date=None, order_amount=None, order_status=None, region=None
    )
    may_1, may_2, may_3 = (datetime(2025, 5, day, 9) for day in (1, 2, 3))

    def apply_and_read(*batch):
        summary.apply(make_silver_df(spark, *batch, *batch))
        columns = ["customer_id", "total_orders", "first_order_date", "last_order_date"]
        return rows(summary.read(), *columns)

    assert apply_and_read(
        make_order(1, "O1"),
        make_order(2, "O2", day=2),
        make_order(3, "O3", day=2),
        order_with_nulls,
    ) == [("C1", 4, may_1, may_2)]
    reassigned_orders = [
        make_order(4 + n, f"O{n}", day=3, customer_id="C2") for n in (1, 2, 4)
    ]
    assert (
        apply_and_read(*reassigned_orders)
        == apply_and_read()
        == [("C1", 1, may_2, may_2), ("C2", 3, may_3, may_3)]
    )
    assert apply_and_read(make_order(9, "O5")) == [
        ("C1", 2, may_1, may_2),
        ("C2", 3, may_3, may_3),
    ]
