"""Tests for scheduled loads and corrupt record recovery. Malformed records are synthetic."""

import os
from datetime import datetime

import pytest

from orderlake.plans import scheduled
from orderlake.plans.recovery import run_recovery
from orderlake.plans.scheduled import run_scheduled_load
from tests.build import HEADER, make_bronze_df, line, may_date, make_order, write_csv
from tests.helpers import remove_last_commit, rows


@pytest.fixture
def run_on(spark, tmp_path):
    def run_load(day):
        paths = (
            str(tmp_path / name) for name in ("landing", "bronze", "silver", "progress")
        )
        return run_scheduled_load(spark, *paths, "shop", datetime(2025, 5, day, 2))

    return run_load


def test_interrupted_run_resumes_with_original_timestamp(
    spark, tmp_path, run_on, monkeypatch
):
    def raise_connection_error(*_args):
        raise ConnectionError("lost the cluster")

    os.utime(write_csv(tmp_path / "landing", "old.csv", HEADER, line("O1")), (1, 1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(scheduled, "load_silver", raise_connection_error)
        run_on(2)
    remove_last_commit(str(tmp_path / "progress"))
    write_csv(tmp_path / "landing", "new.csv", HEADER, line("O2"))

    assert list(run_on(3)) == [may_date(2), may_date(3)]
    expected = [("O1", datetime(2025, 5, 2, 2)), ("O2", datetime(2025, 5, 3, 2))]
    for layer in ("bronze", "silver"):
        layer_df = spark.read.parquet(str(tmp_path / layer))
        assert rows(layer_df, "order_id", "_ingestion_timestamp") == expected


def test_run_without_valid_rows_is_logged_and_does_not_block_later_runs(
    tmp_path, run_on, caplog
):
    write_csv(tmp_path / "landing", "a.csv", HEADER, "O1")
    assert run_on(2) == {} and "no clean row" in caplog.text
    assert not (tmp_path / "silver").exists()
    write_csv(tmp_path / "landing", "b.csv", HEADER, line("O2"))
    assert list(run_on(3)) == [may_date(3)]


def test_recovery_routes_each_record_once_and_reclassifies_when_format_is_added(
    spark, tmp_path
):
    lines = [
        'O1;"C;1";;1.50;done;01/05/2025 09:30;N;surplus',
        "O2,C1,P1,1e3,done,2025-05-01,N",
        "O3,C1,P1,2,done,01.05.2025,N",
        "O4;C1;P1;1,50;done;2025-05-01;N",
    ]
    corrupt_rows = [
        make_order(seq, None, _corrupt_record=text) for seq, text in enumerate(lines, 1)
    ]
    bronze_df = make_bronze_df(spark, *corrupt_rows, make_order(9, "O9"))
    paths = [f"{tmp_path}/{n}" for n in "ab"]

    report = run_recovery(bronze_df, *paths)
    columns = [
        "customer_id",
        "product_id",
        "order_amount",
        "order_date",
        "_source_file",
    ]
    assert rows(report.recovered, *columns) == [
        ("C;1", None, 1.5, datetime(2025, 5, 1, 9, 30), "shop_1.csv")
    ]
    outcomes = ["BAD_AMOUNT", "BAD_DATE", "TOO_SHORT"]
    assert rows(report.quarantine, "_corrupt_record", "outcome") == list(
        zip(lines[1:], outcomes)
    )

    report = run_recovery(
        bronze_df, *paths, time_formats=["dd/MM/yyyy HH:mm", "dd.MM.yyyy"]
    )
    assert rows(report.recovered, "seq") == [(1,), (3,)]
    assert rows(report.quarantine, "seq") == [(2,), (4,)]
