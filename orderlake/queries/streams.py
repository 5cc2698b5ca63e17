"""Queries that replay a stored table through the streaming jobs.

The table is delivered in batches. After each batch the stream restarts from its checkpoint and
stops once it has processed all available data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlake.functions.order_rules import MANDATORY_KEYS
from orderlake.operators.cleaning import clean_orders, drop_unusable_rows, standardise
from orderlake.plans.incremental import (
    AttributeHistory,
    CustomerSummary,
    DailyRevenue,
    IncrementalTable,
    OrderActivity,
)
from orderlake.queries.history import KEY, TRACKED
from orderlake.queries.tables import load
from orderlake.schemas import (
    CORRUPT_RECORD,
    CUSTOMER,
    INGESTION_DATE,
    ORDER_FEED,
    SILVER_ORDERS,
    select_fields,
)
from orderlake.sources.parquet import read_table
from orderlake.sources.replay import deliver_in_waves
from orderlake.sources.scratch import create_scratch_folder, temporary_folder
from orderlake.streaming.appends import (
    DAILY_DEDUP_SCHEMA,
    ENRICHMENT_SCHEMA,
    build_cleaning_writers,
    build_enrichment_writer,
    build_deduplication_writer,
)
from orderlake.streaming.runner import read_stream, run_available_now
from orderlake.streaming.updates import WindowMetrics, build_update_writer

_LOADED_AT = "_ingestion_timestamp"
_VERSION_COLUMNS = ("seq", *ORDER_FEED.names, INGESTION_DATE)


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each bronze row to the clean table or quarantine, and return the clean table."""
    clean_path = create_scratch_folder(spark)
    quarantine_path = create_scratch_folder(spark)
    _replay(
        load(spark, data_dir, "bronze_orders"),
        lambda stream, checkpoint: build_cleaning_writers(
            stream, clean_path, quarantine_path, checkpoint
        ),
    )
    fields = select_fields(SILVER_ORDERS, *_VERSION_COLUMNS, "_dq_amount_valid")
    return read_table(spark, clean_path, StructType(fields))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical records within each ingestion date and return the stream's output."""
    output_path = create_scratch_folder(spark)
    _replay(
        _load_bronze(spark, data_dir, *DAILY_DEDUP_SCHEMA.names),
        lambda stream, checkpoint: [
            build_deduplication_writer(stream, output_path, checkpoint)
        ],
        order=INGESTION_DATE,
    )
    return read_table(spark, output_path, DAILY_DEDUP_SCHEMA)


def stream_orders_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every usable bronze row with its customer's current attributes."""
    columns = ["seq", "order_id", KEY, "order_amount", "order_date"]
    dimension = load(spark, data_dir, "dim_customer")
    output_path = create_scratch_folder(spark)

    def build_writers(stream: DataFrame, checkpoint: str) -> list[DataStreamWriter]:
        orders = standardise(drop_unusable_rows(stream), ids=[KEY], codes=[])
        return [build_enrichment_writer(orders, dimension, output_path, checkpoint)]

    _replay(_load_bronze(spark, data_dir, *columns), build_writers)
    return read_table(
        spark,
        output_path,
        StructType([*select_fields(SILVER_ORDERS, *columns), *ENRICHMENT_SCHEMA]),
    )


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch and return the latest state of every order."""
    bronze = _load_bronze(spark, data_dir, *_VERSION_COLUMNS, _LOADED_AT)
    orders = _replay_into_table(
        OrderActivity(spark, create_scratch_folder(spark)), bronze, clean_orders
    )
    return orders.select(
        *ORDER_FEED.names, "seq", "_dq_amount_valid", "rows_seen", "first_loaded"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue incrementally, retracting corrected and cancelled sales."""
    bronze = _load_bronze(spark, data_dir, *_VERSION_COLUMNS)
    return _replay_into_table(
        DailyRevenue(spark, create_scratch_folder(spark)), bronze, clean_orders
    )


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update lifetime metrics per customer, handling orders reassigned between customers."""
    bronze = _load_bronze(spark, data_dir, *_VERSION_COLUMNS)
    return _replay_into_table(
        CustomerSummary(spark, create_scratch_folder(spark)), bronze, clean_orders
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and invalid rows per source in 24-hour windows that slide by six hours."""
    bronze = _load_bronze(
        spark, data_dir, *MANDATORY_KEYS, "order_amount", "_source_system", _LOADED_AT
    )
    return _replay_into_table(
        WindowMetrics(spark, create_scratch_folder(spark)), bronze, order=_LOADED_AT
    )


def stream_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history from updates alone, inserting late arrivals in order."""
    history = AttributeHistory(
        spark, create_scratch_folder(spark), CUSTOMER, KEY, TRACKED
    )
    return _replay_into_table(history, load(spark, data_dir, "customer_updates"))


def _load_bronze(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "bronze_orders").select(*columns, CORRUPT_RECORD)


def _replay(
    table: DataFrame,
    build_writers: Callable[[DataFrame, str], list[DataStreamWriter]],
    order: str = "seq",
) -> None:
    """Replay `table` as a stream, in batches ordered by the `order` column.

    `build_writers` takes the stream and a checkpoint path and returns the writers to run.
    """
    spark = table.sparkSession
    with temporary_folder(spark) as input_dir, temporary_folder(spark) as checkpoint:
        writers = build_writers(
            read_stream(spark, f"{input_dir}/*", table.schema), checkpoint
        )
        for _ in deliver_in_waves(table, order, input_dir):
            run_available_now(*writers)


def _replay_into_table(
    target: IncrementalTable,
    table: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    order: str = "seq",
) -> DataFrame:
    _replay(
        table,
        lambda stream, checkpoint: [
            build_update_writer(transform(stream), target, checkpoint)
        ],
        order,
    )
    return target.read()
