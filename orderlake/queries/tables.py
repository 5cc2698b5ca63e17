"""Load tables from a data directory, where each is stored as `<name>.parquet`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.operators.latest import latest_orders
from orderlake.sources.parquet import (
    append_by_date,
    rebalance_by_date_if_needed,
    read_table,
)

# Queries use a fixed run timestamp so that their results are reproducible.
RUN_TIME = datetime(2025, 9, 1, 2)

_TABLE_SCHEMAS = {
    "amount_reviews": schemas.AMOUNT_REVIEWS,
    "bronze_orders": schemas.BRONZE_ORDERS,
    "customer_snapshot": schemas.CUSTOMER_SNAPSHOT,
    "customer_updates": schemas.CUSTOMER_UPDATES,
    "dim_customer": schemas.CUSTOMER_DIMENSION,
    "landing_files": schemas.LANDING_FILES,
    "landing_lines": schemas.LANDING_LINES,
    "quality_rules": schemas.QUALITY_RULES,
    "silver_orders": schemas.SILVER_ORDERS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema."""
    return read_table(spark, table_path(data_dir, name), _TABLE_SCHEMAS[name])


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Load a table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def copy_partitioned_by_date(
    spark: SparkSession, data_dir: str, name: str, path: str
) -> None:
    """Copy a table to `path`, partitioned by ingestion date to match the layout the jobs use."""
    append_by_date(rebalance_by_date_if_needed(load(spark, data_dir, name)), path)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each order from the silver table."""
    return latest_orders(load(spark, data_dir, "silver_orders"))
