"""Test data quality checks, their reports and the quality gates that consume them."""

import logging

import pytest
from pyspark.sql import functions as F
from orderlake.plans.gate import publish_passing_batches
from orderlake.quality.checks import (
    INFO,
    WARNING,
    NoDuplicates,
    NoNulls,
    NotEmpty,
    RowCountDrift,
    ValidValues,
    may_proceed,
    run_checks,
)
from orderlake.quality.learned_rules import LearnedRules
from orderlake.quality.monitors import check_row_count_drift
from orderlake.quality.rule_table import run_rules
from orderlake.schemas import QUALITY_RULES
from tests.build import make_bronze_df, make_df, may_date, make_order, make_silver_df
from tests.helpers import rows


@pytest.fixture(scope="module")
def parcels(spark):
    records = [
        (1, "Lund", "SENT"),
        (2, None, "LOST"),
        (2, " ", None),
        (3, "Oslo", "SENT"),
    ]
    return make_df(spark, records, "id int, city string, state string")


def test_non_critical_failures_are_logged_by_severity_and_do_not_block(parcels, caplog):
    checks = [NoNulls("city", WARNING), NoNulls("state", INFO)]
    with caplog.at_level(logging.INFO, "orderlake"):
        assert may_proceed(run_checks(parcels, "parcels", checks))
    assert [record.levelno for record in caplog.records] == [
        logging.WARNING,
        logging.INFO,
    ]


def test_empty_table_fails_only_the_not_empty_check(parcels):
    checks = [NotEmpty(), NoNulls("id"), NoDuplicates("id"), ValidValues("state", [])]
    report = run_checks(parcels.limit(0), "parcels", [*checks, RowCountDrift("id")])
    statuses = [status for _, status in rows(report, "position", "status")]
    assert statuses == ["FAILED", *["PASSED"] * 4]


def test_null_in_allowed_values_does_not_mask_violations(parcels):
    report = run_checks(parcels, "parcels", [ValidValues("state", ["SENT", None])])
    assert rows(report, "status", "actual") == [
        ("FAILED", "1 unexpected values: 'LOST'")
    ]


def test_report_lists_only_most_frequent_unexpected_values(spark):
    codes_df = spark.range(1000).select(
        F.least("id", F.lit(900)).cast("string").alias("code")
    )
    report = run_checks(codes_df, "codes", [ValidValues("code", ["0"], listed=2)])
    assert rows(report, "actual") == [("900 unexpected values, such as '1', '900'",)]


def test_row_count_drift_measures_both_directions_and_passes_at_threshold(spark):
    row_counts = {1: 100, 2: 107, 4: 100, 5: 92}
    df = make_df(
        spark,
        [(may_date(d),) for d, count in row_counts.items() for _ in range(count)],
        "day date",
    )
    assert rows(
        check_row_count_drift(df, 7, "day"), "day", "status", "severity", "actual"
    ) == [
        (may_date(1), "PASSED", "INFO", "100"),
        (may_date(2), "PASSED", "WARNING", "107 rows (7.0% change)"),
        (may_date(4), "PASSED", "WARNING", "100 rows (6.5% change)"),
        (may_date(5), "FAILED", "WARNING", "92 rows (8.0% change)"),
    ]


def test_misconfigured_rules_are_skipped(spark, parcels):
    rules = [
        (1, "parcels", "valid_values", "state", None, ["SENT"]),
        (2, "parcels", "valid_values", "id", "CRITICAL", ["1"]),
        (3, "parcels", "no_nulls", "postcode", None, None),
        (4, "letters", "not_empty", None, None, None),
    ]
    report = run_rules(make_df(spark, rules, QUALITY_RULES), {"parcels": parcels})
    assert rows(
        report, "rule_id", "status", "severity", "measured", "table_may_proceed"
    ) == [
        (1, "FAILED", "WARNING", 1, True),
        *((rule_id, "SKIPPED", "CRITICAL", None, True) for rule_id in (2, 3, 4)),
    ]


def test_large_rule_set_returns_one_result_per_rule(spark, parcels):
    allowlists = [["SENT"], ["LOST"], ["SENT", "LOST"], [], ["LOST", None]]
    rules = [
        (n, "parcels", "valid_values", "state", None, allowlists[n % 5])
        for n in range(10_001)
    ]
    report = run_rules(
        make_df(spark, rules, QUALITY_RULES), {"parcels": parcels}, checks_per_job=2
    )
    expected = [(n, [1, 2, 0, 3, 2][n % 5]) for n in range(10_001)]
    assert rows(report, "rule_id", "measured") == expected


def test_quality_gate_publishes_batches_with_warnings_and_blocks_critical_failures(
    spark, tmp_path
):
    output_path = str(tmp_path / "released")
    orders = [
        make_order(1, "O1"),
        make_order(2, "O2", _source_system="till", order_status="HELD"),
        make_order(3, "O3", day=2),
        make_order(4, "O4", day=2, customer_id=None),
    ]
    outcomes_df = publish_passing_batches(make_bronze_df(spark, *orders), output_path)
    assert rows(
        outcomes_df, "_ingestion_date", "_source_system", "row_count", "outcome"
    ) == [
        (may_date(1), "shop", 1, "PASS"),
        (may_date(1), "till", 1, "ALERT"),
        (may_date(2), "shop", 2, "STOP"),
        (may_date(2), "till", 0, "STOP"),
    ]
    assert rows(spark.read.parquet(output_path), "seq") == [(1,), (2,)]

    publish_passing_batches(make_bronze_df(spark, orders[0], orders[0]), output_path)
    assert spark.read.parquet(output_path).isEmpty()


def test_saved_rules_flag_rare_codes_and_out_of_range_amounts(spark, tmp_path):
    """For amounts 1 to 200, the learned range is bounded by the values ranked 2 and 198."""
    history = [make_order(n, f"O{n}", order_amount=float(n)) for n in range(1, 201)]
    history[0]["region"] = "RARE"
    LearnedRules.learn(make_silver_df(spark, *history)).save(str(tmp_path))
    batch_df = make_silver_df(
        spark,
        make_order(1, "O1", order_amount=1.0, region="RARE"),
        make_order(2, "O2", order_amount=2.0),
        make_order(3, "O3", order_amount=198.0),
        make_order(4, "O4", order_amount=199.0),
        make_order(5, "O5", order_amount=1e6, product_id="NEW"),
    )
    assert rows(LearnedRules.load(spark, str(tmp_path)).test(batch_df)) == [
        (may_date(1), 5, 0, 1, 4, 1, 1)
    ]
