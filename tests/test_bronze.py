"""Test bronze ingestion of landing files. All records are synthetic; some are deliberately corrupt."""

import gzip
import logging
import os
from datetime import datetime

import pytest
from orderlake.schemas import LANDING_FILES, LANDING_LINES
from orderlake.sources.parquet import append_by_date
from orderlake.streaming.ingest import read_file_log, build_ingest_writer
from orderlake.streaming.runner import run_available_now
from tests.build import (
    HEADER,
    make_bronze_df,
    list_data_files,
    line,
    make_order,
    write_csv,
)
from tests.helpers import remove_last_commit, rows


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def bronze(tmp_path):
    return str(tmp_path / "bronze")


def test_stream_ingests_each_file_exactly_once_despite_failure_before_commit(
    spark, tmp_path, landing, bronze
):
    progress_path = str(tmp_path / "progress")
    write_csv(landing, "a.csv", HEADER, line("O1"))
    writer = build_ingest_writer(spark, str(landing), bronze, progress_path, "shop")
    run_available_now(writer)
    remove_last_commit(progress_path)
    write_csv(landing, "a_again.csv", HEADER, line("O1"))
    write_csv(landing, "other.csv", "id,amount", "1,2")
    write_csv(landing, "zero.csv")
    run_available_now(writer)
    files_before_rerun = list_data_files(bronze)
    run_available_now(writer)

    assert list_data_files(bronze) == files_before_rerun
    assert rows(spark.read.parquet(bronze), "_source_file") == [
        ("a.csv",),
        ("a_again.csv",),
    ]
    rejected_df = read_file_log(spark, progress_path).where("NOT accepted")
    assert rows(rejected_df, "file_name") == [("other.csv",), ("zero.csv",)]
    with pytest.raises(ValueError, match="either by streams or by batch runs"):
        append_by_date(make_bronze_df(spark, make_order(1, "O2")), bronze)


def test_stream_ingests_file_with_old_modification_time(
    spark, tmp_path, landing, bronze
):
    write_csv(landing, "a.csv", HEADER, line("O1"))
    writer = build_ingest_writer(
        spark, str(landing), bronze, str(tmp_path / "progress"), "shop"
    )
    run_available_now(writer)
    last_year = datetime.now().timestamp() - 365 * 24 * 3600
    os.utime(
        write_csv(landing, "restored.csv", HEADER, line("O2")), (last_year, last_year)
    )
    run_available_now(writer)
    assert rows(spark.read.parquet(bronze), "order_id") == [("O1",), ("O2",)]
