"""Parquet read and write helpers shared by all layers.

Each task writes one file per ingestion date it holds. If dates are mixed across tasks, as after a
shuffle on the order key, call `rebalance_by_date` before a partitioned write to avoid small files.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.dates import as_date, date_literal
from orderlake.schemas import INGESTION_DATE, LOAD_ID
from orderlake.sources.files import exists, list_partition_values
from orderlake.sources.literals import create_empty_df


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from a table, which may be empty."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with schema merging. Columns missing from older files are read as null."""
    return spark.read.parquet(path, mergeSchema=True)


def list_partition_dates(spark: SparkSession, path: str) -> list[date]:
    """List the ingestion dates that have a partition under `path`, in ascending order."""
    return sorted(map(as_date, list_partition_values(spark, path, INGESTION_DATE)))


def collect_ingestion_dates(df: DataFrame) -> set[date]:
    """Collect the distinct ingestion dates in `df`."""
    return {
        row[INGESTION_DATE] for row in df.select(INGESTION_DATE).distinct().collect()
    }


def read_partitions(
    spark: SparkSession, path: str, dates: Collection[date], schema: StructType
) -> DataFrame:
    """Read the given ingestion date partitions without listing files in any other partition."""
    paths = [
        _get_partition_path(path, day)
        for day in list_partition_dates(spark, path)
        if day in dates
    ]
    if not paths:
        return create_empty_df(spark, schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    return df.select(*schema.names)


def read_date_range(
    spark: SparkSession, path: str, start: date | str, end: date | str
) -> DataFrame:
    """Read all columns of the rows ingested between `start` and `end`, inclusive.

    If the table is partitioned by ingestion date, other partitions are pruned before file listing.
    """
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"the date range starts on {start}, after its end on {end}")
    paths = [
        _get_partition_path(path, day)
        for day in list_partition_dates(spark, path)
        if start <= day <= end
    ]
    if paths:
        df = spark.read.option("basePath", path).parquet(*paths, mergeSchema=True)
    else:
        df = spark.read.parquet(path)
    return df.where(
        F.col(INGESTION_DATE).between(date_literal(start), date_literal(end))
    )


def rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by ingestion date. Adaptive query execution splits skewed dates across tasks."""
    return df.hint("rebalance", INGESTION_DATE)


def rebalance_by_date_if_needed(df: DataFrame) -> DataFrame:
    """Apply `rebalance_by_date` unless a date column scan finds enough tasks, each with few dates.

    Large stored tables usually skip the rebalance, because their rows are in arrival order.
    """
    task_dates_df = df.select(
        F.spark_partition_id().alias("task"), INGESTION_DATE
    ).distinct()
    file_count, task_count, date_count = task_dates_df.agg(
        F.count("*"),
        F.approx_count_distinct("task"),
        F.approx_count_distinct(INGESTION_DATE),
    ).first()
    has_few_files = file_count <= 2 * (task_count + date_count)
    has_enough_tasks = 2 * task_count >= df.sparkSession.sparkContext.defaultParallelism
    return df if has_few_files and has_enough_tasks else rebalance_by_date(df)


def append_by_date(df: DataFrame, path: str) -> None:
    """Append to a table partitioned by ingestion date, leaving existing files unchanged."""
    _validate_partition_layout(df.sparkSession, path, by_load=False)
    df.write.partitionBy(INGESTION_DATE).mode("append").parquet(path)


def append_load(df: DataFrame, path: str, load_id: str) -> None:
    """Append a load idempotently by overwriting its own subpartition within each ingestion date."""
    _validate_partition_layout(df.sparkSession, path, by_load=True)
    _overwrite_partitions(
        df.withColumn(LOAD_ID, F.lit(load_id)), path, INGESTION_DATE, LOAD_ID
    )


def overwrite_date_partitions(df: DataFrame, path: str) -> None:
    """Overwrite only the ingestion date partitions present in `df`."""
    _overwrite_partitions(df, path, INGESTION_DATE)


def truncate_date_partitions(
    spark: SparkSession, path: str, schema: StructType, dates: Collection[date]
) -> None:
    """Empty the given date partitions, which `overwrite_date_partitions` cannot do."""
    for day in dates:
        empty_df = create_empty_df(spark, schema).drop(INGESTION_DATE)
        empty_df.write.mode("overwrite").parquet(_get_partition_path(path, day))


def rebuild_date_partitions(df: DataFrame, path: str, source: DataFrame) -> DataFrame:
    """Overwrite each date in `source` with the derived rows in `df` and return the full table.

    Existing partitions are truncated if their date is in `source` but has no rows in `df`.
    """
    spark = df.sparkSession
    existing_dates = set(list_partition_dates(spark, path))
    if existing_dates and (
        rerun_dates := existing_dates & collect_ingestion_dates(source)
    ):
        truncate_date_partitions(
            spark, path, df.schema, rerun_dates - collect_ingestion_dates(df)
        )
    overwrite_date_partitions(rebalance_by_date(df), path)
    return read_table(spark, path, df.schema)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with a small number of well-sized files and read it back.

    Uses a rebalance because coalescing would also reduce the upstream aggregation's parallelism.
    """
    df.hint("rebalance").write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if `path` already exists."""
    df.write.mode("errorifexists").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    writer = df.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def _validate_partition_layout(spark: SparkSession, path: str, by_load: bool) -> None:
    """Reject mixed layouts: Spark cannot read a table that is only partly partitioned by load."""
    conflicting_glob = "*.parquet" if by_load else f"{LOAD_ID}=*"
    dates = list_partition_dates(spark, path)
    if dates and exists(
        spark, f"{_get_partition_path(path, dates[0])}/{conflicting_glob}"
    ):
        raise ValueError(
            f"{path} must be filled either by streams or by batch runs, not by both"
        )


def _get_partition_path(path: str, day: date) -> str:
    return f"{path.rstrip('/')}/{INGESTION_DATE}={day.isoformat()}"
