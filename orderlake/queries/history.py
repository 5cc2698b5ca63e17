"""Queries that maintain and read SCD Type 2 tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import history, timeline
from orderlake.operators.cleaning import clean_orders
from orderlake.operators.latest import (
    ARRIVAL_RANKING,
    keep_latest_per_day,
    latest_orders,
)
from orderlake.operators.skew import HotKeys
from orderlake.plans.dimension import run_merge, run_snapshot_merge
from orderlake.queries.tables import RUN_TIME, load, load_orders, table_path
from orderlake.schemas import INGESTION_DATE
from orderlake.sources.parquet import create_table
from orderlake.sources.scratch import create_scratch_folder

# Customer dimension: a name or city change creates a new version; a segment change does not.
KEY = "customer_id"
TRACKED = ("customer_name", "city")
ATTRIBUTES = (*TRACKED, "segment")


def scd2_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer's latest update as new, changed or unchanged (merge dry run)."""
    updates_df = history.latest_update_per_key(
        load(spark, data_dir, "customer_updates"), KEY
    )
    return history.classify_updates(
        _load_dimension(spark, data_dir), updates_df, KEY, TRACKED
    ).select(
        KEY,
        *ATTRIBUTES,
        history.CHANGE_TYPE,
        F.col("customer_name_changed").alias("name_changed"),
        "city_changed",
    )


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into the dimension as one batch, using their latest effective date."""
    updates_df = load(spark, data_dir, "customer_updates")
    latest_date = updates_df.agg(F.max(history.EFFECTIVE_DATE)).first()[0]
    return _merge(spark, data_dir, latest_date or RUN_TIME.date())


def scd2_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a full snapshot into the dimension, expiring customers absent from the snapshot."""
    snapshot_date = (
        load(spark, data_dir, "customer_snapshot")
        .agg(F.max("snapshot_date"))
        .first()[0]
    )
    input_paths = (
        table_path(data_dir, name) for name in ("dim_customer", "customer_snapshot")
    )
    output_path = f"{create_scratch_folder(spark)}/history"
    effective_date = snapshot_date or RUN_TIME.date()
    return run_snapshot_merge(
        spark, *input_paths, output_path, KEY, TRACKED, effective_date, RUN_TIME
    ).dimension


def scd2_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer changes that appear in the full snapshot but not in the update feed."""
    tables = ("dim_customer", "customer_updates", "customer_snapshot")
    return history.find_missed_changes(
        *(load(spark, data_dir, name) for name in tables), KEY, TRACKED
    )


def scd2_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates into the dimension in order, one batch per effective date."""
    return _merge(spark, data_dir, effective_date=None).drop(history.UPDATED_AT)


def scd2_backdated_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension with every update at its effective date, including backdated ones."""
    updates_df = load(spark, data_dir, "customer_updates")
    return _create_history_table(
        history.merge_backdated_updates(
            _load_dimension(spark, data_dir), updates_df, KEY, TRACKED
        )
    )


def scd2_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the dimension without duplicates, overlaps or no-op versions."""
    return _create_history_table(
        timeline.repair_history(_load_dimension(spark, data_dir), KEY, TRACKED)
    )


def scd2_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add inferred members for customers who ordered before they appeared in the dimension."""
    dim_df = _load_dimension(spark, data_dir)
    orders_df = load_orders(spark, data_dir)
    return _create_history_table(
        history.with_inferred_members(dim_df, orders_df, "order_date", KEY)
    )


def scd2_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD2 history of each order's status, amount and region by ingestion date."""
    clean_df = clean_orders(load(spark, data_dir, "bronze_orders"))
    daily_orders_df = keep_latest_per_day(
        clean_df, "order_id", INGESTION_DATE, ARRIVAL_RANKING
    )
    tracked_cols = ["order_status", "order_amount", "region"]
    attribute_cols = ["customer_id", *tracked_cols]
    return _create_history_table(
        history.build_versions(
            daily_orders_df, INGESTION_DATE, "order_id", tracked_cols, attribute_cols
        )
    )


def scd2_as_of_snapshot(
    spark: SparkSession, data_dir: str, day: date | str = date(2025, 3, 15)
) -> DataFrame:
    """Return a snapshot of the customer dimension as of `day`."""
    return timeline.snapshot_as_of(
        _load_dimension(spark, data_dir), day, KEY, ATTRIBUTES
    )


def scd2_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer version that was valid on the order date."""
    silver_df = load(spark, data_dir, "silver_orders")
    dim_df = _load_dimension(spark, data_dir)
    orders_df = latest_orders(silver_df).select(
        "order_id", KEY, "order_date", "order_amount"
    )
    hot_keys = HotKeys.find(silver_df, KEY)
    return timeline.as_of_join(orders_df, "order_date", dim_df, KEY, TRACKED, hot_keys)


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer histories with overlaps, gaps, invalid flags or not exactly one current row."""
    return timeline.audit_history(_load_dimension(spark, data_dir), KEY)


def scd2_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each name or city change with its date, old value and new value."""
    return timeline.change_log(_load_dimension(spark, data_dir), KEY, TRACKED)


def scd2_city_headcount(
    spark: SparkSession,
    data_dir: str,
    first_month: date | str = date(2022, 1, 1),
    last_month: date | str = date(2025, 8, 1),
) -> DataFrame:
    """Count customers per city on the first of each month, along with moves in and out."""
    dim_df = _load_dimension(spark, data_dir)
    counts_df = timeline.monthly_headcount(
        dim_df, first_month, last_month, KEY, TRACKED, "city"
    )
    return counts_df.withColumnRenamed("members", "customers")


def _load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "dim_customer")


def _merge(
    spark: SparkSession, data_dir: str, effective_date: date | None
) -> DataFrame:
    dim_path = table_path(data_dir, "dim_customer")
    updates_path = table_path(data_dir, "customer_updates")
    output_path = f"{create_scratch_folder(spark)}/history"
    report = run_merge(
        spark,
        dim_path,
        updates_path,
        output_path,
        KEY,
        TRACKED,
        effective_date,
        RUN_TIME,
    )
    return report.dimension


def _create_history_table(versions_df: DataFrame) -> DataFrame:
    return create_table(
        versions_df, f"{create_scratch_folder(versions_df.sparkSession)}/history"
    )
