"""Low-cost monitoring with mergeable sketches: tasks shuffle fixed-size summaries, not values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import named, record
from orderlake.functions.numbers import is_finite
from orderlake.schemas import INGESTION_DATE

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
_LOG_REGISTERS = 14

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count per ingestion month and overall (period ALL)."""
    summaries = [
        record(
            column_name=F.lit(name),
            rows=F.count(named(name)),
            sketch=_build_hll_sketch(named(name)),
        )
        for name in columns
    ]
    monthly_df = (
        df.groupBy(F.trunc(INGESTION_DATE, "month").alias("month"))
        .agg(F.array(*summaries).alias("columns"))
        .select("month", F.inline("columns"))
    )
    month_label = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    return (
        monthly_df.withColumn("period", F.explode(F.array(month_label, F.lit("ALL"))))
        .groupBy("period", "column_name")
        .agg(
            F.sum("rows").alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def estimate_daily_quantiles(
    df: DataFrame,
    column: str = "order_amount",
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of finite values per ingestion date, within a relative `rank_error`."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        df.where(is_finite(column))
        .groupBy(INGESTION_DATE)
        .agg(
            F.count("*").alias("amount_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_active_customers(
    orders_df: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate rolling distinct customer counts per region for each length in `window_days`.

    Each order is added to one daily sketch, and rolling counts come from merging those sketches.
    """
    daily_df = (
        orders_df.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_date"), "region")
        .agg(
            F.count("*").alias("order_count"),
            _build_hll_sketch(F.col("customer_id")).alias("sketch"),
        )
    )
    date_window = Window.partitionBy("region").orderBy(F.unix_date("order_date"))

    def estimate_rolling_count(days: int) -> Column:
        merged = F.hll_union_agg("sketch").over(
            date_window.rangeBetween(1 - days, Window.currentRow)
        )
        return F.hll_sketch_estimate(merged).alias(f"customers_{days}d")

    return daily_df.select(
        "order_date", "region", "order_count", *map(estimate_rolling_count, window_days)
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0025
) -> DataFrame:
    """Return the values of the string `columns` that occur in at least `min_share` of all rows.

    A frequent-items sketch yields at most 2 / `min_share` candidates per column, with no false
    negatives. A second scan counts only the candidates, so long-tail keys are never shuffled.
    """
    freq_items_df = (
        df.select(*columns).stat.freqItems(list(columns), min_share / 2).toDF(*columns)
    )
    candidates_df = freq_items_df.select(
        F.explode(F.concat(*columns)).alias("key_value")
    )
    row_count = df.count()
    return (
        df.unpivot([], list(columns), "column_name", "key_value")
        .join(F.broadcast(candidates_df), "key_value", "semi")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("approx_rows"))
        .where(F.col("approx_rows") >= min_share * row_count)
        .withColumn("total_rows", F.lit(row_count).cast("long"))
    )


def _build_hll_sketch(value: Column) -> Column:
    """Aggregate into a HyperLogLog sketch, hashing values first so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _LOG_REGISTERS
    )
