"""Exact column profiling and distribution drift across batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from orderlake.functions.columns import ColumnNames, any_of, named, names, record
from orderlake.functions.numbers import is_finite, spread, total
from orderlake.operators.joins import join_null_safe
from orderlake.schemas import DATE, INGESTION_DATE, DOUBLE, STRING, TIMESTAMP


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_cols: ColumnNames = ()
) -> DataFrame:
    """Compute row, null and exact distinct counts, min, max, mean and stddev per group and column.

    Numeric statistics use the finite values of numeric columns and the lengths of string columns.
    """
    group_cols = names(group_cols)
    dtypes = {name: df.schema[name].dataType for name in columns}
    stats_df = (
        df.groupBy(*group_cols)
        .agg(
            F.array(
                *(_build_column_stats(name, dtype) for name, dtype in dtypes.items())
            ).alias("columns")
        )
        .select(*group_cols, F.inline("columns"))
    )
    # Unpivot to one value column per type, so all columns share a shuffle without a cast to string.
    value_cols = {
        dtype: f"_value_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    value_structs = [
        record(
            column_name=F.lit(name),
            **{
                value_col: (
                    named(name) if dtype == dtypes[name] else F.lit(None).cast(dtype)
                )
                for dtype, value_col in value_cols.items()
            },
        )
        for name in columns
    ]
    distinct_counts_df = (
        df.select(*group_cols, F.inline(F.array(*value_structs)))
        .where(
            any_of(F.col(value_col).isNotNull() for value_col in value_cols.values())
        )
        .distinct()
        .groupBy(*group_cols, "column_name")
        .count()
    )
    return join_null_safe(
        stats_df, distinct_counts_df, [*group_cols, "column_name"], "left"
    ).select(
        *group_cols,
        "column_name",
        "row_count",
        "null_count",
        F.zeroifnull("count").alias("distinct_count"),
        *(f"{statistic}_number" for statistic in ("min", "max", "mean", "stddev")),
        "min_time",
        "max_time",
    )


def compute_category_drift(
    batches_df: DataFrame,
    baseline_df: DataFrame,
    columns: Sequence[str],
    batch_col: str = INGESTION_DATE,
) -> DataFrame:
    """Compute the total variation distance between each batch's distribution and the baseline's.

    Proportions sum to 1 on both sides, so half the sum of absolute differences equals the sum of
    positive differences. Only values present in a batch contribute, which avoids cross joining
    batches with all baseline values.
    """

    def unpivot_columns(df: DataFrame, *id_cols: str) -> DataFrame:
        return df.unpivot(list(id_cols), list(columns), "column_name", "value")

    batch_counts_df = (
        unpivot_columns(batches_df, batch_col)
        .groupBy(batch_col, "column_name", "value")
        .count()
    )
    baseline_counts_df = (
        unpivot_columns(baseline_df)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("usual"))
    )
    batch_sizes_df = batches_df.groupBy(batch_col).agg(F.count("*").alias("row_count"))

    baseline_share = F.try_divide(F.zeroifnull("usual"), F.lit(baseline_df.count()))
    share_diff = F.col("count") / F.col("row_count") - baseline_share
    is_unseen = F.col("usual").isNull()
    joined_df = join_null_safe(
        batch_counts_df, baseline_counts_df, ["column_name", "value"], "left"
    )
    return (
        join_null_safe(joined_df, batch_sizes_df, batch_col)
        .groupBy(batch_col, "column_name", "row_count")
        .agg(
            F.sum(F.when(share_diff < 0, 0.0).otherwise(share_diff)).alias("distance"),
            F.count_if(is_unseen).alias("unseen_values"),
            total(F.when(is_unseen, F.col("count"))).alias("unseen_rows"),
        )
        .withColumn(
            "distance", F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance"))
        )
    )


def _build_column_stats(name: str, dtype: DataType) -> Column:
    value = named(name)
    if isinstance(dtype, NumericType):
        numeric_value = F.when(is_finite(value), value)
    else:
        numeric_value = F.length(value) if dtype == STRING else F.lit(None)
    numeric_value = numeric_value.cast(DOUBLE)
    timestamp_value = (value if dtype in (TIMESTAMP, DATE) else F.lit(None)).cast(
        TIMESTAMP
    )
    return record(
        column_name=F.lit(name),
        row_count=F.count("*"),
        null_count=F.count_if(value.isNull()),
        min_number=F.min(numeric_value),
        max_number=F.max(numeric_value),
        mean_number=F.avg(numeric_value),
        stddev_number=spread(numeric_value),
        min_time=F.min(timestamp_value),
        max_time=F.max(timestamp_value),
    )
