"""End-to-end tests for the medallion pipeline."""

import logging

import pytest
from orderlake.queries.gold import medallion_withdraw_files
from orderlake.schemas import BRONZE_ORDERS
from tests.build import (
    line,
    may_date,
    make_order,
    write_table,
)
from tests.helpers import rows


def test_build_and_file_withdrawal_reuse_row_counts(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    collect_calls = []
    original_collect = dataframe_cls.collect

    def record_and_collect(df):
        if df.columns[0] == "_ingestion_date" and (files := df.inputFiles()):
            collect_calls.append((df.columns[1:], files))
        return original_collect(df)

    # The corrupt record is synthetic.
    records = [
        make_order(1, "O1", _source_file="a"),
        make_order(2, "O2"),
        make_order(3, None, _corrupt_record="?"),
    ]
    write_table(tmp_path, "bronze_orders", records, BRONZE_ORDERS)
    monkeypatch.setattr(dataframe_cls, "collect", record_and_collect)
    diff_df = medallion_withdraw_files(spark, str(tmp_path))

    assert rows(diff_df) == [(may_date(1), "NORTH", 20.0, 2, 10.0, 1)]
    assert collect_calls and not any(
        "bronze_orders" in file for _, files in collect_calls for file in files
    )
    assert ["count"] not in [metric_columns for metric_columns, _ in collect_calls]
