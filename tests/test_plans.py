"""Tests for physical plan properties that determine job cost at scale."""

import re

import pytest
from pyspark.sql import functions as F

from orderlake.operators.marts import daily_revenue
from orderlake.plans.incremental import CurrentOrders, CustomerSummary, OrderActivity
from orderlake.quality.checks import (
    NoDuplicates,
    NoNulls,
    NotEmpty,
    RowCountNear,
    ValidRows,
    run_checks,
)
from orderlake.queries import history, quality
from orderlake.queries.tables import load, load_orders, table_path
from orderlake.schemas import BRONZE_ORDERS
from orderlake.sources.buckets import BucketSpec
from orderlake.sources.parquet import rebalance_by_date_if_needed, read_date_range
from orderlake.streaming.appends import build_deduplication_writer
from orderlake.streaming.runner import read_stream, run_available_now
from tests.build import make_order, make_silver_df, write_table


@pytest.fixture
def plan(capsys):
    """Return a helper that captures a DataFrame's physical plan as text, root operator first."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def bucket_writes(monkeypatch, plan):
    """Record the physical plan of each bucketed write."""
    plans, original_write = [], BucketSpec.write

    def explain_and_write(bucket_spec, df, *args, **kwargs):
        plans.append(plan(bucket_spec.deal(df)))
        original_write(bucket_spec, df, *args, **kwargs)

    monkeypatch.setattr(BucketSpec, "write", explain_and_write)
    return plans


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


def get_downstream_operators(plan_text, marker):
    """Return the operators downstream of the plan line containing `marker`, nearest first."""
    nodes = [
        re.match(r"([ :+-]*)(\w*)", line)
        for line in plan_text[: plan_text.index(marker)].splitlines()
    ]
    depth, operators = len(nodes[-1][1]), []
    for node in reversed(nodes):
        if len(node[1]) < depth:
            depth = len(node[1])
            operators.append(node[2])
    return operators


def test_orders_are_partially_deduplicated_before_shuffle(spark, small_dir, plan):
    operators = re.findall(
        r"WindowGroupLimit|Exchange", plan(load_orders(spark, small_dir))
    )
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_daily_revenue_prunes_unused_columns(spark, small_dir, plan):
    plan_text = plan(daily_revenue(load_orders(spark, small_dir)))
    assert count_shuffles(plan_text) == 2
    assert not re.search("customer_id|product_id|_source_file", plan_text)


def test_date_range_filter_is_pushed_down_to_scan(spark, small_dir, plan, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    filtered_df = read_date_range(
        spark, table_path(small_dir, "bronze_orders"), "2025-05-03", "2025-05-03"
    )
    assert "GreaterThanOrEqual(_ingestion_date,2025-05-03)" in plan(filtered_df)


def test_basic_quality_checks_share_one_scan(spark, small_dir, plan):
    checks = [
        NotEmpty(),
        NoNulls("order_id"),
        ValidRows("region", ["METRO"]),
        RowCountNear(5),
    ]
    for suite in (checks, [*checks, NoDuplicates("order_id")]):
        report_df = run_checks(load(spark, small_dir, "bronze_orders"), "orders", suite)
        assert plan(report_df).count("FileScan") == 1


def test_duplicate_detection_uses_one_shuffle_and_one_sort(spark, small_dir, plan):
    plan_text = plan(quality.dq_duplicate_orders(spark, small_dir))
    assert count_shuffles(plan_text) == plan_text.count("- Sort ") == 1
    assert "Expand" not in plan_text


def test_scd2_change_log_uses_one_shuffle(spark, small_dir, plan):
    assert count_shuffles(plan(history.scd2_change_log(spark, small_dir))) == 1


def test_as_of_lookup_avoids_joining_orders_to_versions(spark, small_dir, plan):
    plan_text = plan(history.scd2_orders_as_of(spark, small_dir))
    assert "Join" not in plan_text and count_shuffles(plan_text) == 2


@pytest.mark.parametrize("kind", [CurrentOrders, OrderActivity])
def test_upsert_shuffles_only_incoming_batch(
    spark, small_dir, tmp_path, plan, bucket_writes, kind
):
    orders = kind(spark, str(tmp_path))
    orders.table.compact_after = 1
    for _ in range(3):
        orders.apply(load(spark, small_dir, "silver_orders"))
    *_, compaction_plan, upsert_plan = bucket_writes
    read_plan = plan(orders.read())

    assert count_shuffles(
        upsert_plan
    ) == 1 and "Exchange" not in get_downstream_operators(upsert_plan, "Bucketed: true")
    assert count_shuffles(compaction_plan) == count_shuffles(read_plan) == 0
    assert read_plan.count("FileScan") == 1


def test_customer_summary_scans_batch_changes_once_per_write(
    spark, tmp_path, configure, bucket_writes
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    summary = CustomerSummary(spark, str(tmp_path))
    for day in (1, 2):
        summary.apply(make_silver_df(spark, make_order(day, "O1", day)))
    *_, timestamps_plan, customers_plan = bucket_writes

    assert (timestamps_plan.count("FileScan"), customers_plan.count("FileScan")) == (
        2,
        4,
    )
    assert not re.search("order_id|order_amount|region", timestamps_plan)
    assert count_shuffles(customers_plan) == 3


def test_streaming_deduplication_does_not_shuffle_existing_rows(
    spark, tmp_path, bucket_writes
):
    for name in "ab":
        write_table(tmp_path / "inbox", name, [make_order(1, "O1")], BRONZE_ORDERS)
        stream_df = read_stream(spark, f"{tmp_path}/inbox", BRONZE_ORDERS)
        run_available_now(
            build_deduplication_writer(
                stream_df, f"{tmp_path}/out", f"{tmp_path}/progress"
            )
        )
    assert "Exchange" not in get_downstream_operators(
        bucket_writes[-1], "Bucketed: true"
    )


def test_rebalances_by_date_only_when_partitions_span_many_dates(spark, plan):
    def make_dates_df(epoch_day):
        date_col = F.date_from_unix_date(epoch_day.cast("int")).alias("_ingestion_date")
        return spark.range(10_000, numPartitions=10).select(date_col)

    assert (
        count_shuffles(
            plan(rebalance_by_date_if_needed(make_dates_df(F.col("id") / 100)))
        )
        == 0
    )
    assert (
        count_shuffles(
            plan(rebalance_by_date_if_needed(make_dates_df(F.col("id") % 100)))
        )
        == 1
    )
