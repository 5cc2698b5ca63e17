"""Queries for bronze-to-silver cleaning, quarantine and row count reconciliation."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import EmptyBatch
from orderlake.functions.dates import timestamp_literal
from orderlake.operators.cleaning import (
    clean_orders,
    reconcile_row_counts,
    spelling_variants,
    to_silver,
)
from orderlake.operators.evolution import conform
from orderlake.operators.series import Calendar, ingestion_calendar
from orderlake.plans.incremental import CurrentOrders
from orderlake.plans.scheduled import run_scheduled_load
from orderlake.plans.silver import (
    backfill_silver,
    load_quarantine,
    load_silver,
    run_silver,
)
from orderlake.queries.bronze import UNLISTED_SOURCE
from orderlake.queries.tables import (
    RUN_TIME,
    load,
    load_with_inferred_schema,
    copy_partitioned_by_date,
    table_path,
)
from orderlake.schemas import CORRUPT_RECORD, INGESTION_DATE, ORDER_FEED, SILVER_ORDERS
from orderlake.sources.literals import create_empty_df
from orderlake.sources.parquet import read_or_empty, read_table
from orderlake.sources.replay import restore_arrival_times, restore_files
from orderlake.sources.scratch import create_scratch_folder, temporary_folder

log = logging.getLogger(__name__)

SCHEDULE = (datetime(2025, 8, 15, 2), datetime(2025, 8, 20, 2), RUN_TIME)


def silver_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the latest bronze ingestion date and return the written partition."""
    with _skip_empty_batch(), temporary_folder(spark) as bronze_path:
        run_date = _get_bronze_calendar(load(spark, data_dir, "bronze_orders")).last
        copy_partitioned_by_date(spark, data_dir, "bronze_orders", bronze_path)
        report = run_silver(
            spark, bronze_path, create_scratch_folder(spark), run_date, RUN_TIME
        )
        return report.written.select(*SILVER_ORDERS.names)
    return create_empty_df(spark, SILVER_ORDERS)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from all of bronze, deduplicating within each ingestion date."""
    bronze_path = table_path(data_dir, "bronze_orders")
    silver_path = f"{create_scratch_folder(spark)}/silver"
    with _skip_empty_batch():
        dates = _get_bronze_calendar(load(spark, data_dir, "bronze_orders"))
        return backfill_silver(
            spark, bronze_path, silver_path, dates.first, dates.last, RUN_TIME
        ).written
    return create_empty_df(spark, SILVER_ORDERS)


def silver_partition_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job twice for the earliest bronze date, then summarise each silver partition."""
    silver_path = f"{create_scratch_folder(spark)}/silver"
    copy_partitioned_by_date(spark, data_dir, "silver_orders", silver_path)
    with _skip_empty_batch():
        run_date = _get_bronze_calendar(load(spark, data_dir, "bronze_orders")).first
        for _ in range(2):
            run_silver(
                spark,
                table_path(data_dir, "bronze_orders"),
                silver_path,
                run_date,
                RUN_TIME,
            )
    return (
        read_table(spark, silver_path, SILVER_ORDERS)
        .groupBy(INGESTION_DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("distinct_orders"),
            F.count_if("_dq_amount_valid").alias("valid_amount_rows"),
            F.max("_silver_processed_at").alias("last_processed_at"),
        )
    )


def silver_evolved_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver from the evolved feed schema, which has string amounts and no `product_id`."""
    bronze = load_with_inferred_schema(spark, data_dir, "bronze_orders_v2")
    silver = to_silver(conform(bronze, ORDER_FEED), RUN_TIME).limit(0)
    with _skip_empty_batch():
        silver = load_silver(
            bronze, f"{create_scratch_folder(spark)}/silver", RUN_TIME
        ).written
    added_columns = ["sales_channel", "discount_amount", "delivery_note"]
    flag_columns = ["_dq_amount_valid", "_dq_cast_failed"]
    return silver.select(
        "seq", *ORDER_FEED.names, *added_columns, INGESTION_DATE, *flag_columns
    )


def scheduled_load_runs(
    spark: SparkSession, data_dir: str, schedule: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Return silver after scheduled runs that each load the files landed since the previous run.

    Each file is staged for the first run that starts after its arrival, or else for the final run.
    """
    work_dir = create_scratch_folder(spark)
    paths = [
        f"{work_dir}/{name}" for name in ("landing", "bronze", "silver", "progress")
    ]
    landing_path, _, silver_path, _ = paths
    pending_files = load(spark, data_dir, "landing_files")
    lines = load(spark, data_dir, "landing_lines")
    for run_time in schedule:
        has_landed = (F.col("arrived_at") < timestamp_literal(run_time)) | F.lit(
            run_time == schedule[-1]
        )
        landed_files = pending_files.where(has_landed)
        pending_files = pending_files.where(~has_landed)
        restore_files(landed_files, lines, landing_path)
        restore_arrival_times(landed_files, landing_path)
        run_scheduled_load(spark, *paths, UNLISTED_SOURCE, run_time)
    lineage_columns = ["_ingestion_timestamp", INGESTION_DATE]
    return read_or_empty(spark, silver_path, SILVER_ORDERS).select(
        *ORDER_FEED.names, *lineage_columns
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze row excluded from silver, with its rejection reason."""
    path = f"{create_scratch_folder(spark)}/quarantine"
    quarantined = load_quarantine(load(spark, data_dir, "bronze_orders"), path)
    raw_columns = [
        "seq",
        *ORDER_FEED.names,
        CORRUPT_RECORD,
        INGESTION_DATE,
        "_source_file",
    ]
    return quarantined.select(*raw_columns, "reason", "kept_seq")


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile read, corrupt, missing-key, duplicate, written and flagged row counts per date."""
    return reconcile_row_counts(load(spark, data_dir, "bronze_orders"))


def silver_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's raw status and region values with their standardised forms."""
    return spelling_variants(load(spark, data_dir, "bronze_orders"))


def orders_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned bronze into a table seeded from silver and return each order's current row."""
    orders = CurrentOrders(spark, f"{create_scratch_folder(spark)}/orders")
    orders.seed(load(spark, data_dir, "silver_orders"))
    orders.apply(clean_orders(load(spark, data_dir, "bronze_orders")))
    metadata_columns = ["seq", INGESTION_DATE, "_dq_amount_valid", "action"]
    return orders.read().select(*ORDER_FEED.names, *metadata_columns)


def _get_bronze_calendar(bronze: DataFrame) -> Calendar:
    calendar = ingestion_calendar(bronze)
    if not calendar.length:
        raise EmptyBatch("bronze has no rows")
    return calendar


@contextmanager
def _skip_empty_batch() -> Iterator[None]:
    """Log and suppress the job's `EmptyBatch` error so the query can return any existing data."""
    try:
        yield
    except EmptyBatch as exc:
        log.error("The silver job wrote nothing: %s", exc)
