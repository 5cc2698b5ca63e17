"""Append-only streaming jobs with exactly-once output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlake.functions.order_rules import is_corrupt
from orderlake.operators.cleaning import clean_orders, get_unusable_rows
from orderlake.operators.joins import is_broadcastable, lookup_join
from orderlake.operators.timeline import current_versions
from orderlake.schemas import (
    CUSTOMER,
    DATE,
    BOOLEAN,
    INGESTION_DATE,
    LINEAGE,
    LOAD_ID,
    ORDER_FEED,
    STRING,
    LONG,
    make_fields,
    select_fields,
)
from orderlake.sources.buckets import BucketSpec, default_bucket_count
from orderlake.sources.files import read_state_file, write_state_file
from orderlake.sources.parquet import collect_ingestion_dates, list_partition_dates
from orderlake.sources.scratch import materialize, create_scratch_folder
from orderlake.streaming.runner import build_foreach_batch_writer, make_load_id

# Columns that `build_deduplication_writer` deduplicates on and writes.
DAILY_DEDUP_SCHEMA = StructType([LINEAGE[INGESTION_DATE], *ORDER_FEED])

# Schema for reading that output. Bucketed scans omit partition values, so the files store copies.
_DEDUPLICATED_SCHEMA = StructType(
    [*ORDER_FEED, *make_fields(_content_hash=LONG, _day=DATE, _passed_by=STRING)]
)

_CUSTOMER_ATTRIBUTES = ("customer_name", "city", "segment")

# Columns that `build_enrichment_writer` adds to each order.
ENRICHMENT_SCHEMA = StructType(
    [*make_fields(matched=BOOLEAN), *select_fields(CUSTOMER, *_CUSTOMER_ATTRIBUTES)]
)


def build_cleaning_writers(
    bronze_df: DataFrame, clean_path: str, quarantine_path: str, checkpoint_path: str
) -> list[DataStreamWriter]:
    """Build writers that route each bronze row to the clean table or, with a reason, to quarantine.

    Uses two streams rather than one with two writes, so that Spark's file sink can commit each
    table atomically.
    """

    def build_writer(df: DataFrame, path: str, name: str) -> DataStreamWriter:
        options = {"path": path, "checkpointLocation": f"{checkpoint_path}/{name}"}
        return (
            df.writeStream.format("parquet")
            .partitionBy(INGESTION_DATE)
            .options(**options)
        )

    return [
        build_writer(clean_orders(bronze_df), clean_path, "clean"),
        build_writer(get_unusable_rows(bronze_df), quarantine_path, "quarantine"),
    ]


def build_deduplication_writer(
    bronze_df: DataFrame,
    path: str,
    checkpoint_path: str,
    bucket_count: int | None = None,
) -> DataStreamWriter:
    """Build a writer that drops corrupt rows and deduplicates by content per ingestion date.

    The only state is the output already written for the current micro-batch's dates, so no state
    is held for other dates. A watermark would also bound the state but would drop late rows, and
    streaming `dropDuplicates` shuffles every duplicate of a row to the same task.

    The output is bucketed by content hash, so only the batch is shuffled. `bucket_count` is fixed
    on the first run and defaults to `default_bucket_count`.
    """
    spark = bronze_df.sparkSession
    state_path = f"{checkpoint_path}/buckets"
    if not read_state_file(spark, state_path):
        write_state_file(
            spark, state_path, {"count": bucket_count or default_bucket_count(spark)}
        )
    bucket_spec = BucketSpec(
        ["_content_hash"], read_state_file(spark, state_path)["count"]
    )

    def deduplicate_batch(batch_df: DataFrame, query_id: str, batch_id: int) -> None:
        load_id = F.lit(make_load_id(query_id, batch_id))
        dedup_cols = DAILY_DEDUP_SCHEMA.names
        deduped_df = batch_df.distinct().withColumn(
            "_content_hash", F.xxhash64(*dedup_cols)
        )
        existing_dates = set(list_partition_dates(spark, path))
        if existing_dates and (
            overlapping_dates := existing_dates & collect_ingestion_dates(batch_df)
        ):
            partition_globs = [
                f"{INGESTION_DATE}={day}/{LOAD_ID}=*" for day in overlapping_dates
            ]
            stored_df = bucket_spec.read(
                spark, path, partition_globs, _DEDUPLICATED_SCHEMA
            )
            stored_df = stored_df.where(F.col("_passed_by") != load_id)
            stored_df = stored_df.withColumnRenamed("_day", INGESTION_DATE)
            deduped_df = bucket_spec.join(
                deduped_df, stored_df, "left", dedup_cols
            ).where(F.isnull("_passed_by"))
        metadata_cols = {
            "_day": F.col(INGESTION_DATE),
            "_passed_by": load_id,
            LOAD_ID: load_id,
        }
        bucket_spec.write(
            deduped_df.withColumns(metadata_cols),
            path,
            partition_by=[INGESTION_DATE, LOAD_ID],
        )

    parsed_df = bronze_df.where(~is_corrupt()).select(*DAILY_DEDUP_SCHEMA.names)
    return build_foreach_batch_writer(parsed_df, deduplicate_batch, checkpoint_path)


def build_enrichment_writer(
    orders_df: DataFrame, dimension_df: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Build a writer that appends orders with `matched` and the customer's current attributes.

    The dimension is reduced to one row per customer when the writer is built, so the stream sees
    dimension changes only after a restart. If it is too large to broadcast, it is bucketed instead.
    Each micro-batch then looks up only the customers it needs and salts skewed keys, such as
    marketplace customers.
    """
    spark = orders_df.sparkSession
    current_df = current_versions(dimension_df, "customer_id", _CUSTOMER_ATTRIBUTES)
    customers_df = materialize(
        current_df.select("customer_id", *_CUSTOMER_ATTRIBUTES, "is_current")
    )
    bucket_spec = BucketSpec(["customer_id"], default_bucket_count(spark))
    can_broadcast = is_broadcastable(customers_df)
    if not can_broadcast:
        scratch_dir = create_scratch_folder(spark)
        bucket_spec.write(customers_df, f"{scratch_dir}/customers")
        customers_df = bucket_spec.read(
            spark, scratch_dir, ["customers"], customers_df.schema
        )

    def enrich_batch(batch_df: DataFrame, query_id: str, batch_id: int) -> None:
        keys_df = batch_df.select("customer_id").distinct()
        lookup_df = (
            customers_df
            if can_broadcast
            else bucket_spec.join(keys_df, customers_df, "inner")
        )
        enriched_df = lookup_join(
            batch_df, lookup_df, "customer_id", "left", can_broadcast
        ).select(
            *batch_df.columns,
            F.col("is_current").isNotNull().alias("matched"),
            *_CUSTOMER_ATTRIBUTES,
        )
        enriched_df.write.mode("overwrite").parquet(
            f"{path}/{LOAD_ID}={make_load_id(query_id, batch_id)}"
        )

    return build_foreach_batch_writer(orders_df, enrich_batch, checkpoint_path)
