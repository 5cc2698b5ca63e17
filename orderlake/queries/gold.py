"""Queries for gold tables, related reports and end-to-end medallion pipeline runs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import CriticalCheckFailed
from orderlake.functions.numbers import total
from orderlake.operators import marts, reports
from orderlake.operators.cleaning import clean_orders
from orderlake.operators.recovery import get_recovered_rows, reparse_corrupt_rows
from orderlake.operators.series import ingestion_calendar
from orderlake.plans.gold import CUSTOMER_SUMMARY, DAILY_REVENUE, run_gold
from orderlake.plans.incremental import DailyRevenue
from orderlake.plans.medallion import (
    Lakehouse,
    catch_up,
    count_files,
    run_medallion,
    withdraw_files,
)
from orderlake.quality.batches import QualityLog
from orderlake.quality.checks import CRITICAL
from orderlake.quality.monitors import find_corrupt_files
from orderlake.queries.bronze import UNLISTED_SOURCE
from orderlake.queries.tables import (
    RUN_TIME,
    load,
    load_orders,
    copy_partitioned_by_date,
    table_path,
)
from orderlake.schemas import INGESTION_DATE, MONEY
from orderlake.sources.parquet import overwrite_table
from orderlake.sources.replay import restore_files
from orderlake.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of revenue, sales and average order value per day and region."""
    return _publish(marts.daily_revenue(load_orders(spark, data_dir)), DAILY_REVENUE)


def gold_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics table of lifetime metrics and favourite region per customer."""
    summary_df = marts.customer_summary(load_orders(spark, data_dir), RUN_TIME)
    return _publish(summary_df, CUSTOMER_SUMMARY)


def gold_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each customer's current attributes, history, order metrics and revenue rank."""
    orders_df = load_orders(spark, data_dir)
    dim_df = load(spark, data_dir, "dim_customer")
    return _publish(marts.customer_360(orders_df, dim_df), "customer_360")


def gold_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's city as of the order date."""
    orders_df = load_orders(spark, data_dir)
    dim_df = load(spark, data_dir, "dim_customer")
    return _publish(marts.revenue_by_city(orders_df, dim_df), "monthly_revenue_by_city")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job twice and return row, order and revenue totals for each table."""
    gold_path = f"{create_scratch_folder(spark)}/gold"
    for _ in range(2):
        gold = run_gold(
            spark, table_path(data_dir, "silver_orders"), gold_path, RUN_TIME
        )

    def compute_totals(table_name: str, df: DataFrame, revenue_col: str) -> DataFrame:
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            total("total_orders").alias("total_orders"),
            total(F.col(revenue_col).cast(MONEY)).cast("double").alias("total_revenue"),
        )

    return compute_totals(
        DAILY_REVENUE, gold.daily_revenue, "total_revenue"
    ).unionByName(
        compute_totals(
            CUSTOMER_SUMMARY, gold.customer_summary, "total_lifetime_revenue"
        )
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily revenue from silver, then apply new and corrected orders from bronze."""
    revenue = DailyRevenue(spark, create_scratch_folder(spark))
    revenue.apply(load(spark, data_dir, "silver_orders"))
    revenue.apply(clean_orders(load(spark, data_dir, "bronze_orders")))
    return revenue.read()


def gold_customer_region_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer and region, with each region's share and rank."""
    return marts.customer_region_mix(load_orders(spark, data_dir))


def gold_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per region with rolling 7-day and month-to-date metrics."""
    calendar = ingestion_calendar(load(spark, data_dir, "silver_orders"))
    return reports.revenue_trend(load_orders(spark, data_dir), calendar)


def gold_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and customers by month and region, with subtotals."""
    return reports.revenue_rollup(load_orders(spark, data_dir))


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month and region."""
    return reports.top_products(load_orders(spark, data_dir))


def gold_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    return reports.cohort_retention(load_orders(spark, data_dir))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue between silver and the two gold tables."""
    return reports.reconciliation(load(spark, data_dir, "silver_orders"))


def gold_revenue_restatements(
    spark: SparkSession, data_dir: str, closing_day: date | str = date(2025, 3, 31)
) -> DataFrame:
    """Return the daily metrics that have changed since they were reported on `closing_day`."""
    return reports.restatements(load(spark, data_dir, "silver_orders"), closing_day)


def gold_recovery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily revenue impact of recovering orders from corrupt bronze records."""
    bronze_df = load(spark, data_dir, "bronze_orders")
    reparsed_df = materialize(reparse_corrupt_rows(bronze_df))
    return reports.revenue_impact(
        clean_orders(bronze_df), clean_orders(get_recovered_rows(reparsed_df))
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions between loads and their durations."""
    return reports.status_transitions(load(spark, data_dir, "silver_orders"))


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the landing files through bronze, silver and gold and return daily revenue."""
    work_dir = create_scratch_folder(spark)
    manifest_df = load(spark, data_dir, "landing_files")
    restore_files(
        manifest_df, load(spark, data_dir, "landing_lines"), f"{work_dir}/landing"
    )
    gold = run_medallion(
        spark,
        f"{work_dir}/landing",
        Lakehouse.under(work_dir),
        UNLISTED_SOURCE,
        RUN_TIME,
        manifest=manifest_df,
    )
    return gold.daily_revenue.drop("_last_updated")


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a bronze catch-up run halfway, resume it and return the customer summary."""
    lakehouse = Lakehouse.under(create_scratch_folder(spark))
    copy_partitioned_by_date(spark, data_dir, "silver_orders", lakehouse.silver)
    bronze_df = load(spark, data_dir, "bronze_orders")
    catch_up(
        bronze_df,
        lakehouse,
        RUN_TIME,
        max_dates=ingestion_calendar(bronze_df).length // 2,
    )
    return catch_up(bronze_df, lakehouse, RUN_TIME).customer_summary.drop(
        "_last_updated"
    )


def medallion_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged quality check results across all layers and bronze ingestion dates.

    A date with no clean rows is treated as a critical failure here and blocks the gold write.
    """
    lakehouse = Lakehouse.under(create_scratch_folder(spark))
    try:
        catch_up(
            load(spark, data_dir, "bronze_orders"),
            lakehouse,
            RUN_TIME,
            empty_date=CRITICAL,
        )
    except CriticalCheckFailed as exc:
        log.error("Gold was not written: %s", exc)
    columns = [
        "table_name",
        INGESTION_DATE,
        "check_type",
        "severity",
        "measured",
        "status",
    ]
    return QualityLog(spark, lakehouse.quality_log).read().select(*columns)


def medallion_withdraw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue before and after withdrawing files with over 5% corrupt rows."""
    lakehouse = Lakehouse.under(create_scratch_folder(spark))
    bronze_df = load(spark, data_dir, "bronze_orders")
    counts = count_files(bronze_df)
    before_df = materialize(
        catch_up(bronze_df, lakehouse, RUN_TIME, file_counts=counts).daily_revenue
    )
    gold_after = withdraw_files(
        bronze_df,
        lakehouse,
        find_corrupt_files(bronze_df),
        RUN_TIME,
        file_counts=counts,
    )
    return reports.revenue_change(before_df, gold_after.daily_revenue)


def _publish(rows: DataFrame, table_name: str) -> DataFrame:
    return overwrite_table(
        rows, f"{create_scratch_folder(rows.sparkSession)}/{table_name}"
    )
