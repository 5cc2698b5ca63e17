"""Tests for SCD Type 2 dimension merges, using synthetic customer data."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderlake.operators.history import (
    OPEN_END,
    classify_updates,
    merge_batch,
    merge_backdated_updates,
    with_inferred_members,
)
from orderlake.operators.timeline import audit_history, snapshot_as_of
from orderlake.plans.dimension import run_merge, run_snapshot_merge
from orderlake.queries.history import KEY, TRACKED
from orderlake.queries.tables import load, table_path
from orderlake.schemas import CUSTOMER_DIMENSION, CUSTOMER_SNAPSHOT, CUSTOMER_UPDATES
from orderlake.sources.scratch import materialize
from tests.build import (
    RUN_TIME,
    make_df,
    may_date,
    make_order,
    make_silver_df,
    write_table,
)
from tests.helpers import assert_rows_equal, rows

LONG_AGO = date(2020, 1, 1)
LAST_YEAR = date(2024, 1, 1)

EXISTING_ROWS = [
    ("moves", "Ada", "Oslo", "home", LONG_AGO, LAST_YEAR, False, None),
    ("moves", "Ada", "Lund", "home", LAST_YEAR, OPEN_END, True, None),
    ("stays", "Bo", "Lund", "home", LAST_YEAR, OPEN_END, True, None),
    ("silent", "Cy", "Lund", "home", LAST_YEAR, OPEN_END, True, None),
    ("was_null", "Di", None, "home", LAST_YEAR, OPEN_END, True, None),
    ("future", "Ed", "Lund", "home", may_date(20), OPEN_END, True, None),
]
UPDATE_ROWS = [
    (1, "moves", "Ada", "Bergen", "home", may_date(7)),
    (2, "moves", "Ada", "Turku", "trade", may_date(7)),
    (3, "stays", "Bo", "Lund", "trade", may_date(7)),
    (4, "was_null", "Di", "Oslo", "home", may_date(7)),
    (5, "new", "Flo", None, None, may_date(7)),
    (6, "future", "Ed", "Oslo", "home", may_date(7)),
    (7, None, "Gus", "Oslo", "home", may_date(7)),
]
EXPECTED_MERGED_ROWS = [
    EXISTING_ROWS[0],
    ("moves", "Ada", "Lund", "home", LAST_YEAR, may_date(7), False, RUN_TIME),
    ("moves", "Ada", "Turku", "trade", may_date(7), OPEN_END, True, RUN_TIME),
    EXISTING_ROWS[2],
    EXISTING_ROWS[3],
    ("was_null", "Di", None, "home", LAST_YEAR, may_date(7), False, RUN_TIME),
    ("was_null", "Di", "Oslo", "home", may_date(7), OPEN_END, True, RUN_TIME),
    EXISTING_ROWS[5],
    ("new", "Flo", None, None, may_date(7), OPEN_END, True, RUN_TIME),
]


@pytest.fixture(scope="module")
def paths(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("dimension")
    return (
        write_table(base_dir, "stored", EXISTING_ROWS, CUSTOMER_DIMENSION),
        write_table(base_dir, "updates", UPDATE_ROWS, CUSTOMER_UPDATES),
        str(base_dir / "merged"),
    )


@pytest.fixture(scope="module")
def report(spark, paths):
    return run_merge(spark, *paths, KEY, TRACKED, may_date(7), RUN_TIME)


def test_merge_expires_only_current_rows_of_changed_keys(spark, report):
    assert rows(report.dimension) == rows(
        make_df(spark, EXPECTED_MERGED_ROWS, CUSTOMER_DIMENSION)
    )


def test_merge_reports_rejected_and_null_key_updates(report):
    assert report.outcomes == {
        "NEW": 1,
        "CHANGED": 2,
        "UNCHANGED": 1,
        "REFUSED": 1,
        "NO_KEY": 1,
    }
    assert rows(report.refused_updates, KEY) == [("future",)]
    assert rows(report.keyless_updates, "seq") == [(7,)]


def test_merge_batch_is_idempotent(spark, report):
    updates_df = make_df(spark, UPDATE_ROWS, CUSTOMER_UPDATES)
    rerun_df = merge_batch(
        report.dimension, updates_df, KEY, TRACKED, may_date(7), "2025-07-01 00:00:00"
    )
    assert rows(rerun_df) == rows(report.dimension)


def test_new_version_is_valid_from_effective_date(report):
    for day, city in ((may_date(6), "Lund"), (may_date(7), "Turku")):
        assert ("moves", city) in rows(
            snapshot_as_of(report.dimension, day, KEY, TRACKED), KEY, "city"
        )


def test_merge_cannot_overwrite_input_dimension(spark, paths):
    dim_path, updates_path, _ = paths
    with pytest.raises(AnalysisException, match="already exists"):
        run_merge(
            spark, dim_path, updates_path, dim_path, KEY, TRACKED, may_date(7), RUN_TIME
        )
    assert spark.read.parquet(dim_path).count() == len(EXISTING_ROWS)


def test_merge_supports_composite_key_and_custom_tracked_columns(spark):
    existing_df = make_df(
        spark,
        [
            (1, "a", 2.0, LAST_YEAR, OPEN_END, True),
            (1, "b", 2.0, LAST_YEAR, OPEN_END, True),
        ],
        "shop int, item string, price double, valid_from date, valid_to date, is_current boolean",
    )
    prices_df = make_df(
        spark, [(1, "a", 2.0), (1, "b", 3.0)], "shop int, item string, price double"
    )
    key_columns = ["shop", "item"]

    classified_df = classify_updates(existing_df, prices_df, key_columns, ["price"])
    assert rows(classified_df, "item", "_change_type") == [
        ("a", "UNCHANGED"),
        ("b", "CHANGED"),
    ]
    merged_df = merge_batch(
        existing_df, prices_df, key_columns, ["price"], may_date(7), RUN_TIME
    )
    assert rows(merged_df, "item", "price", "valid_to") == [
        ("a", 2.0, OPEN_END),
        ("b", 2.0, may_date(7)),
        ("b", 3.0, OPEN_END),
    ]


def test_multi_date_replay_matches_sequential_merges(spark, awkward_dir, tmp_path):
    days = [date(2023, 2, 1), date(2025, 3, 15), date(2025, 3, 31), date(2025, 8, 1)]
    updates_df = load(spark, awkward_dir, "customer_updates")
    updates_df.where(F.col("effective_date").isin(days)).write.parquet(
        f"{tmp_path}/updates"
    )
    paths = (
        table_path(awkward_dir, "dim_customer"),
        f"{tmp_path}/updates",
        f"{tmp_path}/merged",
    )
    replayed_df = run_merge(spark, *paths, KEY, TRACKED, None, RUN_TIME).dimension

    sequential_df = load(spark, awkward_dir, "dim_customer")
    for day in days:
        batch_df = updates_df.where(F.col("effective_date") == day)
        sequential_df = materialize(
            merge_batch(sequential_df, batch_df, KEY, TRACKED, day, RUN_TIME)
        )
    assert rows(replayed_df) == rows(sequential_df)


def test_update_effective_on_open_end_date_leaves_one_current_row(spark, tmp_path):
    records = [
        (1, "new", "Flo", "Lund", None, may_date(7)),
        (2, "new", "Flo", "Oslo", None, OPEN_END),
    ]
    dim_path = write_table(tmp_path, "stored", [], CUSTOMER_DIMENSION)
    updates_path = write_table(tmp_path, "updates", records, CUSTOMER_UPDATES)
    report = run_merge(
        spark,
        dim_path,
        updates_path,
        f"{tmp_path}/merged",
        KEY,
        TRACKED,
        None,
        RUN_TIME,
    )
    assert rows(report.dimension, "city", "is_current") == [
        ("Lund", False),
        ("Oslo", True),
    ]


def test_backdated_merge_repairs_invalid_history(spark, awkward_dir):
    invalid_df = load(spark, awkward_dir, "dim_customer")
    merged_df = merge_backdated_updates(
        invalid_df, load(spark, awkward_dir, "customer_updates"), KEY, TRACKED
    )
    assert not audit_history(invalid_df, KEY).isEmpty()
    assert audit_history(merged_df, KEY).isEmpty()


def test_early_arriving_orders_create_inferred_members(spark):
    orders_df = make_silver_df(
        spark,
        make_order(1, "O1", day=3, customer_id="unknown"),
        make_order(2, "O2", day=4, customer_id="future"),
        make_order(3, "O3", customer_id="stays"),
        make_order(4, "O4", customer_id="undated", order_date=None),
    )
    existing_df = make_df(spark, EXISTING_ROWS, CUSTOMER_DIMENSION)
    extended_df = with_inferred_members(existing_df, orders_df, "order_date", KEY)

    assert rows(extended_df.where("is_inferred"), KEY, "valid_from", "valid_to") == [
        ("future", may_date(4), may_date(20)),
        ("undated", may_date(1), OPEN_END),
        ("unknown", may_date(3), OPEN_END),
    ]
    assert audit_history(extended_df, KEY).isEmpty()


def test_inferred_members_for_undated_or_future_orders_can_be_expired(spark):
    orders_df = make_silver_df(
        spark,
        make_order(1, "O1", day=3, customer_id="new", order_date=datetime(2026, 5, 3)),
        make_order(2, "O2", day=4, customer_id="undated", order_date=None),
    )
    empty_dim_df = make_df(spark, [], CUSTOMER_DIMENSION)
    extended_df = with_inferred_members(empty_dim_df, orders_df, "order_date", KEY)
    update_df = make_df(spark, UPDATE_ROWS[4:5], CUSTOMER_UPDATES)
    merged_df = merge_batch(extended_df, update_df, KEY, TRACKED, may_date(7), RUN_TIME)
    assert rows(merged_df, KEY, "valid_from", "valid_to", "is_inferred") == [
        ("new", may_date(3), may_date(7), True),
        ("new", may_date(7), OPEN_END, False),
        ("undated", may_date(4), OPEN_END, True),
    ]


def merge_snapshot(spark, dim_path, base_dir, snapshot_rows):
    snapshot_path = write_table(base_dir, "export", snapshot_rows, CUSTOMER_SNAPSHOT)
    output_path = f"{base_dir}/out"
    return run_snapshot_merge(
        spark, dim_path, snapshot_path, output_path, KEY, TRACKED, may_date(7), RUN_TIME
    )


def test_snapshot_merge_expires_missing_customers_unless_future_dated(
    spark, paths, tmp_path
):
    snapshot_rows = [update for update in UPDATE_ROWS if update[1] != "future"]
    report = merge_snapshot(spark, paths[0], tmp_path / "a", snapshot_rows)
    expired_row = (
        "silent",
        "Cy",
        "Lund",
        "home",
        LAST_YEAR,
        may_date(7),
        False,
        RUN_TIME,
    )

    assert_rows_equal(
        report.dimension,
        [
            expired_row if row == EXISTING_ROWS[3] else row
            for row in EXPECTED_MERGED_ROWS
        ],
    )
    assert rows(report.refused_updates, KEY) == [("future",)]
    assert (report.outcomes["REMOVED"], report.outcomes["NO_KEY"]) == (1, 1)
    rerun_report = merge_snapshot(
        spark, f"{tmp_path}/a/out", tmp_path / "b", snapshot_rows
    )
    assert rows(rerun_report.dimension) == rows(report.dimension)


def test_empty_snapshot_is_logged_and_expires_no_rows(spark, paths, tmp_path, caplog):
    assert_rows_equal(
        merge_snapshot(spark, paths[0], tmp_path, UPDATE_ROWS[-1:]).dimension,
        EXISTING_ROWS,
    )
    assert "is empty" in caplog.text
