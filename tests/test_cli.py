"""Test the CLI commands as a scheduler would invoke them."""

import os

import pytest

from orderlake.cli import main
from orderlake.queries.catalog import get_all_queries
from orderlake.queries.tables import table_path
from orderlake.schemas import SILVER_ORDERS
from tests.build import HEADER, line, make_order, write_csv, write_table
from tests.helpers import rows

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args) -> int:
    return main([*map(str, args), "--run-time", "2025-05-02 03:00:00"])


def test_medallion_layers_can_be_run_individually(spark, tmp_path):
    landing, bronze, silver, gold, quarantine = (tmp_path / name for name in "abcde")
    write_csv(landing, "a.csv", HEADER, line("O1"), line("O1"), line("O2", amount="5"))

    assert run_cli("bronze", landing, bronze, "--source-system", "shop") == 0
    assert run_cli("check", bronze, "--report-path", tmp_path / "report") == 1
    assert run_cli("silver", bronze, silver, "--date", "2025-05-01") == 1
    assert (
        run_cli(
            "silver",
            bronze,
            silver,
            "--date",
            "2025-05-02",
            "--quarantine-path",
            quarantine,
        )
        == 0
    )
    assert run_cli("check", silver) == 0
    assert run_cli("gold", silver, gold) == 0
    assert run_cli("check", gold / "daily_revenue_by_region") == 0
    assert run_cli("check", gold / "customer_order_summary") == 0

    failed_df = spark.read.parquet(f"{tmp_path}/report").where("status = 'FAILED'")
    assert rows(failed_df, "check_name") == [("orders.order_id.no_duplicates",)]
    assert rows(spark.read.parquet(str(quarantine)), "order_id") == [("O1",)]
    revenue_df = spark.read.parquet(f"{gold}/daily_revenue_by_region")
    assert rows(revenue_df, "total_revenue", "avg_order_value") == [(15.0, 7.5)]


def test_old_file_and_recovered_record_are_loaded_into_silver_for_run_date(
    spark, tmp_path
):
    landing, bronze, silver, progress, recovered, unrecoverable = (
        tmp_path / name for name in "abcdef"
    )
    os.utime(
        write_csv(landing, "a.csv", HEADER, line("O1"), line("O2").replace(",", ";")),
        (1, 1),
    )

    assert (
        run_cli(
            "bronze",
            landing,
            bronze,
            "--source-system",
            "x",
            "--progress-path",
            progress,
        )
        == 0
    )
    assert run_cli("recover", bronze, recovered, unrecoverable) == 0
    assert (
        run_cli(
            "silver",
            bronze,
            silver,
            "--date",
            "2025-05-02",
            "--recovered-path",
            recovered,
        )
        == 0
    )
    assert rows(spark.read.parquet(str(silver)), "order_id") == [("O1",), ("O2",)]


def test_check_command_uses_default_or_explicit_key(tmp_path):
    resent_orders = [make_order(1, "O1"), make_order(2, "O1", day=2, product_id=None)]
    valid_path = write_table(tmp_path, "healthy", resent_orders, SILVER_ORDERS)

    assert run_cli("check", valid_path, "--allowed", "region", "SOUTH") == 0
    assert run_cli("check", valid_path, "--key", "order_id", "--per-date") == 0
    assert run_cli("check", valid_path, "--key", "order_id") == 1
    assert run_cli("check", valid_path, "--mandatory", "product_id") == 1
    assert (
        run_cli(
            "check", write_table(tmp_path, "damaged", resent_orders * 2, SILVER_ORDERS)
        )
        == 1
    )


def test_loads_feed_with_iso_timestamps_and_withdraws_bad_file(spark, tmp_path):
    landing = tmp_path / "landing"
    lake = tmp_path / "lake"
    for name, amount in (("good.csv", "5"), ("bad.csv", "500")):
        write_csv(landing, name, HEADER, line("O1", amount).replace("01 09", "01T09"))
    options = ["--source-system", "shop", "--time-formats", "yyyy-MM-dd'T'HH:mm:ss"]

    assert run_cli("medallion", landing, lake, *options) == 0
    assert run_cli("withdraw", lake, "--files", "bad.csv") == 0
    revenue_df = spark.read.parquet(f"{lake}/gold/daily_revenue_by_region")
    assert rows(revenue_df, "total_revenue") == [(5.0,)]


def test_streaming_table_updates_as_new_files_arrive(spark, tmp_path):
    landing, bronze, progress, state, published = (tmp_path / name for name in "abcde")
    for name, lines in (
        ("a.csv", [line("O1")]),
        ("b.csv", [line("O1", "12"), line("O2")]),
    ):
        write_csv(landing, name, HEADER, *lines)
        run_cli(
            "bronze",
            landing,
            bronze,
            "--source-system",
            "shop",
            "--progress-path",
            progress,
        )
        run_cli(
            "stream",
            bronze,
            state,
            "--table",
            "revenue",
            "--publish-path",
            published / name,
        )
    snapshots_df = spark.read.parquet(f"{published}/*")
    assert rows(snapshots_df, "total_revenue", "total_orders") == [(10.0, 1), (22.0, 2)]


def test_dimension_command_output_matches_scd2_query(spark, small_dir, tmp_path):
    inputs = [
        table_path(small_dir, name) for name in ("dim_customer", "customer_updates")
    ]
    column_args = ["--key", "customer_id", "--tracked", "customer_name", "city"]
    assert run_cli("dimension", *inputs, tmp_path / "job", *column_args) == 0
    assert (
        run_cli(
            "query",
            small_dir,
            "scd2_replay_batches",
            "--output-path",
            tmp_path / "query",
        )
        == 0
    )

    query_df = spark.read.parquet(str(tmp_path / "query"))
    assert rows(spark.read.parquet(str(tmp_path / "job")), *query_df.columns) == rows(
        query_df
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_invalid_date_is_rejected_during_argument_parsing():
    with pytest.raises(SystemExit) as exc_info:
        run_cli("silver", "bronze", "silver", "--date", "2025-02-30")
    assert exc_info.value.code == 2
