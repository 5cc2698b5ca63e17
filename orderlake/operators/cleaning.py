"""Bronze-to-silver cleaning, with rejected-row reporting and row count reconciliation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import timestamp_literal
from orderlake.functions.order_rules import (
    MANDATORY_KEYS,
    has_required_keys,
    has_valid_amount,
    is_corrupt,
    is_usable,
    rejection_reason,
)
from orderlake.functions.text import standardise_code, trim_to_null
from orderlake.operators.latest import (
    DAILY_ORDER_KEY,
    WINNER,
    latest_orders_per_date,
    get_superseded_rows,
    version_ranking,
)
from orderlake.schemas import CORRUPT_RECORD, INGESTION_DATE, LONG

# `order_id` is excluded from both lists because it is matched exactly as received.
ID_COLUMNS = ("customer_id", "product_id")
CODE_COLUMNS = ("order_status", "region")


def drop_unusable_rows(
    bronze: DataFrame, required_keys: Sequence[str] = MANDATORY_KEYS
) -> DataFrame:
    """Drop corrupt rows and rows where any of `required_keys` is null or blank."""
    return bronze.where(is_usable(required_keys)).drop(CORRUPT_RECORD)


def standardise(
    df: DataFrame, ids: Sequence[str] = ID_COLUMNS, codes: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Trim `ids`, trim and upper-case `codes`, and convert blanks in both to null."""
    return df.withColumns(
        {name: trim_to_null(name) for name in ids}
        | {name: standardise_code(name) for name in codes}
    )


def flag_invalid_amounts(df: DataFrame, amount_col: str = "order_amount") -> DataFrame:
    """Add `_dq_amount_valid`. Rows with invalid amounts are kept for reporting."""
    return df.withColumn("_dq_amount_valid", has_valid_amount(amount_col))


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Apply all row-level cleaning. Requires no shuffle and supports streaming DataFrames."""
    return flag_invalid_amounts(standardise(drop_unusable_rows(bronze)))


def to_silver(bronze: DataFrame, processed_at: datetime | str) -> DataFrame:
    """Clean, deduplicate by ingestion date and order, and add the processing timestamp."""
    latest = latest_orders_per_date(clean_orders(bronze))
    return latest.withColumn("_silver_processed_at", timestamp_literal(processed_at))


def get_unusable_rows(bronze: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_orders` drops, with the rejection `reason`."""
    return bronze.where(~is_usable()).withColumn("reason", rejection_reason())


def get_discarded_rows(bronze: DataFrame) -> DataFrame:
    """Return all raw rows that `to_silver` drops, with the rejection `reason`.

    A usable row is marked DUPLICATE if it is an older version or a copy of the retained row.
    `kept_seq` identifies the retained row if the input has a `seq` column.
    """
    seq = F.col("seq") if "seq" in bronze.columns else F.lit(None).cast(LONG)
    duplicates = (
        get_superseded_rows(
            bronze.where(is_usable()), DAILY_ORDER_KEY, version_ranking(bronze), seq
        )
        .withColumnRenamed(WINNER, "kept_seq")
        .withColumn("reason", F.lit("DUPLICATE"))
    )
    return get_unusable_rows(bronze).unionByName(duplicates, allowMissingColumns=True)


def ingestion_counts(bronze: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count total, corrupt and missing-key rows by ingestion date and `group_cols`."""
    return bronze.groupBy(INGESTION_DATE, *group_cols).agg(
        F.count("*").alias("rows_read"),
        F.count_if(is_corrupt()).alias("corrupt_rows"),
        F.count_if(~is_corrupt() & ~has_required_keys()).alias("missing_key_rows"),
    )


def usable_count() -> Column:
    """Compute the usable row count from the output columns of `ingestion_counts`."""
    return F.col("rows_read") - F.col("corrupt_rows") - F.col("missing_key_rows")


def reconcile_row_counts(bronze: DataFrame) -> DataFrame:
    """Count bronze rows by outcome for each ingestion date. The outcomes sum to `rows_read`."""
    output_counts = (
        latest_orders_per_date(drop_unusable_rows(bronze))
        .groupBy(INGESTION_DATE)
        .agg(
            F.count("*").alias("_written"),
            F.count_if(~has_valid_amount()).alias("_flagged"),
        )
    )
    input_counts = ingestion_counts(bronze)
    return input_counts.join(output_counts, INGESTION_DATE, "left").select(
        *input_counts.columns,
        (usable_count() - F.zeroifnull("_written")).alias("duplicate_rows"),
        F.zeroifnull("_written").alias("rows_written"),
        F.zeroifnull("_flagged").alias("invalid_amount_rows"),
    )


def spelling_variants(
    bronze: DataFrame, codes: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Count the raw values of `codes` per source system, alongside their standardised forms."""
    standardised = standardise_code("raw_value")
    return (
        bronze.where(~is_corrupt())
        .unpivot("_source_system", list(codes), "column_name", "raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "_source_system", "raw_value")
        .agg(
            standardised.alias("standard_value"),
            (~standardised.eqNullSafe(F.col("raw_value"))).alias("changed"),
            F.count("*").alias("row_count"),
        )
    )
