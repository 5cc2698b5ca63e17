"""Data quality checks, monitors, anomaly detection and approximate aggregations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.order_rules import is_corrupt
from orderlake.operators.cleaning import clean_orders
from orderlake.operators.series import ingestion_calendar
from orderlake.plans.gate import build_order_checks, publish_passing_batches
from orderlake.quality import anomalies, monitors, profiles, sketches
from orderlake.quality.checks import NoDuplicates, NoNulls, NotEmpty, run_checks
from orderlake.quality.learned_rules import LearnedRules
from orderlake.quality.rule_table import run_rules
from orderlake.queries.tables import load, load_with_inferred_schema, load_orders
from orderlake.schemas import ORDER_FEED
from orderlake.sources.scratch import create_scratch_folder

_CHECKED_TABLES = ("bronze_orders", "silver_orders", "dim_customer", "customer_updates")

_WAREHOUSE_KEYS = {
    "orders": ("o_orderkey",),
    "customer": ("c_custkey",),
    "events": ("event_id",),
    "lineitem": ("l_orderkey", "l_linenumber"),
}

_ID_COLUMNS = ("order_id", "customer_id", "product_id")


def dq_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks on bronze and report whether downstream jobs may proceed."""
    report = run_checks(_load_bronze(spark, data_dir), "orders", build_order_checks())
    return report.drop("table_name", "position", "check_type")


def dq_rule_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks configured in `quality_rules` and report whether each table may proceed."""
    tables = {name: load(spark, data_dir, name) for name in _CHECKED_TABLES}
    return run_rules(load(spark, data_dir, "quality_rules"), tables)


def dq_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the critical checks on the single and composite keys of other warehouse tables."""
    reports = []
    for name, key_columns in _WAREHOUSE_KEYS.items():
        checks = [NotEmpty(), NoNulls(key_columns), NoDuplicates(key_columns)]
        reports.append(
            run_checks(load_with_inferred_schema(spark, data_dir, name), name, checks)
        )
    return reduce(DataFrame.unionByName, reports).select(
        "table_name",
        "check_type",
        F.col("measured").cast("long"),
        "status",
        "actual",
        "expected",
        F.col("may_proceed").alias("table_may_proceed"),
    )


def dq_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate outcome per source and day, publishing batches not marked STOP."""
    return publish_passing_batches(
        _load_bronze(spark, data_dir), f"{create_scratch_folder(spark)}/released"
    )


def dq_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blanks in each source column per ingestion date."""
    return monitors.check_nulls(_load_bronze(spark, data_dir), "orders")


def dq_row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ingestion date's row count with that of the previous ingestion date."""
    return monitors.check_row_count_drift(_load_bronze(spark, data_dir))


def dq_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses outside the allowed set, with their source and first occurrence."""
    return monitors.find_unexpected_values(_load_bronze(spark, data_dir))


def dq_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid bronze row with all the validation rules it fails."""
    return monitors.find_invalid_rows(_load_bronze(spark, data_dir))


def dq_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs and classify them as exact resends or conflicting versions."""
    return monitors.find_duplicate_orders(_load_bronze(spark, data_dir))


def dq_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid row counts and duplicate loads per source file."""
    return monitors.build_file_scorecard(_load_bronze(spark, data_dir))


def dq_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion lag of bronze orders per source and day."""
    return monitors.compute_arrival_delays(_load_bronze(spark, data_dir))


def dq_customer_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose orders a join to the current dimension would drop or fan out."""
    dimension = load(spark, data_dir, "dim_customer")
    return monitors.find_join_key_issues(load_orders(spark, data_dir), dimension)


def dq_near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest dimension keys for unmatched customer IDs that differ only by case or whitespace."""
    dimension = load(spark, data_dir, "dim_customer")
    return monitors.find_near_miss_keys(load_orders(spark, data_dir), dimension)


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column per source system."""
    return profiles.profile_columns(
        _load_non_corrupt_rows(spark, data_dir), ORDER_FEED.names, "_source_system"
    )


def dq_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the status, region and product distributions relative to silver."""
    batches = clean_orders(_load_bronze(spark, data_dir))
    baseline = load(spark, data_dir, "silver_orders")
    return profiles.compute_category_drift(
        batches, baseline, ["order_status", "region", "product_id"]
    )


def dq_learned_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day of bronze against the codes and amount ranges learned from silver."""
    path = f"{create_scratch_folder(spark)}/rules"
    LearnedRules.learn(load(spark, data_dir, "silver_orders")).save(path)
    return LearnedRules.load(spark, path).test(
        clean_orders(_load_bronze(spark, data_dir))
    )


def dq_amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders more than three standard deviations from their product's mean amount."""
    return anomalies.amount_outliers(load_orders(spark, data_dir))


def dq_amount_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount quartiles per product and count orders outside the IQR fences."""
    return anomalies.amount_fences(load_orders(spark, data_dir))


def dq_amount_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics per product after iterative sigma clipping of outliers."""
    return anomalies.sigma_clip(load_orders(spark, data_dir))


def dq_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in each region's daily revenue against a trailing four-week baseline."""
    calendar = ingestion_calendar(load(spark, data_dir, "silver_orders"))
    return anomalies.revenue_anomalies(load_orders(spark, data_dir), calendar)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products, per month and overall."""
    return sketches.estimate_distinct_counts(
        _load_non_corrupt_rows(spark, data_dir), _ID_COLUMNS
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quantiles for each daily batch."""
    return sketches.estimate_daily_quantiles(_load_non_corrupt_rows(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per region over rolling 7-day and 28-day windows."""
    return sketches.estimate_active_customers(load_orders(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among the feed's order, customer and product IDs."""
    return sketches.find_hot_keys(_load_bronze(spark, data_dir), _ID_COLUMNS)


def _load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bronze_orders")


def _load_non_corrupt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_bronze(spark, data_dir).where(~is_corrupt())
