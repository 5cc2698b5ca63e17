"""Data quality monitors for the raw feed, reporting issues by type, frequency and source."""

from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import any_null, any_of, hash_prefixed_key, record
from orderlake.functions.numbers import total
from orderlake.functions.order_rules import (
    MANDATORY_KEYS,
    ORDER_STATUSES,
    has_required_keys,
    has_valid_amount,
    is_corrupt,
    is_usable,
)
from orderlake.functions.text import (
    is_blank,
    is_not_blank,
    normalise_for_matching,
    standardise_code,
)
from orderlake.operators.ranks import FREQUENCY, histogram, quantile_position
from orderlake.operators.series import fill_days, ingestion_calendar
from orderlake.operators.skew import HotKeys
from orderlake.quality.checks import (
    CRITICAL,
    DRIFT_THRESHOLD_PCT,
    INFO,
    WARNING,
    NoNulls,
    is_unexpected,
    evaluate_drift,
)
from orderlake.schemas import INGESTION_DATE, ORDER_FEED, STRING

# A batch is all rows from one source system on one ingestion date.
BATCH_KEYS = ["_source_system", INGESTION_DATE]

# Batch outcomes: blocked, released with an alert, or released.
STOP = "STOP"
ALERT = "ALERT"
PASS = "PASS"


def evaluate_batches(
    bronze_df: DataFrame, statuses: Collection = ORDER_STATUSES
) -> DataFrame:
    """Evaluate every source on every calendar day, so a missing delivery also results in STOP."""
    row_count = F.col("rows")
    has_unexpected_status = is_unexpected(F.col("order_status"), statuses)
    batches_df = (
        bronze_df.groupBy(*BATCH_KEYS, "order_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(any_null(MANDATORY_KEYS)).alias("null_keys"),
            F.count_if(has_unexpected_status).alias("unexpected"),
        )
        .groupBy(*BATCH_KEYS)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum("null_keys").alias("null_key_rows"),
            F.sum(row_count - 1).alias("duplicate_rows"),
            F.sum("unexpected").alias("unexpected_status_rows"),
        )
    )
    is_critical = (F.col("row_count") == 0) | (
        F.greatest("null_key_rows", "duplicate_rows") > 0
    )
    outcome = F.when(is_critical, STOP).when(F.col("unexpected_status_rows") > 0, ALERT)
    gap_filled_df = fill_days(
        batches_df, "_source_system", INGESTION_DATE, ingestion_calendar(bronze_df)
    )
    return gap_filled_df.withColumn("outcome", outcome.otherwise(PASS))


def check_nulls(
    bronze_df: DataFrame,
    table_name: str,
    columns: Sequence[str] = tuple(ORDER_FEED.names),
    required_cols: Collection[str] = MANDATORY_KEYS,
) -> DataFrame:
    """Report null checks and blank counts per ingestion date and column, excluding corrupt rows."""
    results = []
    for name in columns:
        check = NoNulls(name, CRITICAL if name in required_cols else INFO)
        null_count = check.measure(bronze_df)
        is_string = bronze_df.schema[name].dataType == STRING
        results.append(
            record(
                column_name=F.lit(name),
                row_count=F.count("*"),
                null_count=null_count,
                null_share=null_count / F.count("*"),
                blank_count=(
                    F.count_if(is_blank(name)) if is_string else F.lit(0).cast("long")
                ),
                check_name=F.lit(f"{table_name}.{check.name}"),
                verdict=check.judge(null_count),
            )
        )
    return (
        bronze_df.where(~is_corrupt())
        .groupBy(INGESTION_DATE)
        .agg(F.array(*results).alias("results"))
        .select(INGESTION_DATE, F.inline("results"))
        .select(
            "*",
            "verdict.status",
            "verdict.severity",
            "verdict.actual",
            "verdict.expected",
        )
        .drop("verdict")
    )


def check_row_count_drift(
    df: DataFrame,
    threshold_pct: float = DRIFT_THRESHOLD_PCT,
    date_col: str = INGESTION_DATE,
) -> DataFrame:
    """Check each date's row count for drift from the previous date present in the data."""
    # The unpartitioned window is safe because its input has only one row per date.
    previous_count = F.lag("row_count", 1, 0).over(Window.orderBy(date_col))
    result = evaluate_drift(
        F.col("row_count"), F.col("previous_count"), threshold_pct, WARNING
    )
    return (
        df.groupBy(date_col)
        .agg(F.count("*").alias("row_count"))
        .withColumn("previous_count", previous_count)
        .withColumn("result", result)
        .select(
            date_col,
            "row_count",
            "previous_count",
            F.col("result.measured").alias("pct_change"),
            *(
                f"result.{name}"
                for name in ("status", "severity", "actual", "expected")
            ),
        )
    )


def find_corrupt_files(bronze_df: DataFrame, max_percent: int = 5) -> DataFrame:
    """Return each `_source_file` in which more than `max_percent` of the rows are corrupt."""
    exceeds_threshold = 100 * F.count_if(is_corrupt()) > max_percent * F.count("*")
    files_df = bronze_df.groupBy("_source_file").agg(exceeds_threshold.alias("is_bad"))
    return files_df.where("is_bad").select("_source_file")


def find_unexpected_values(
    bronze_df: DataFrame,
    column: str = "order_status",
    allowed: Collection = ORDER_STATUSES,
) -> DataFrame:
    """Return the standardised codes not in `allowed` per source, with their first occurrence."""
    return (
        bronze_df.where(~is_corrupt())
        .withColumn(column, standardise_code(column))
        .where(is_unexpected(F.col(column), allowed))
        .groupBy("_source_system", column)
        .agg(
            F.count("*").alias("row_count"),
            F.min(INGESTION_DATE).alias("first_seen"),
            F.max(INGESTION_DATE).alias("last_seen"),
            F.min_by("_source_file", "seq").alias("first_file"),
        )
    )


def find_invalid_rows(
    bronze_df: DataFrame, statuses: Collection = ORDER_STATUSES
) -> DataFrame:
    """Return each raw row that fails validation, with all the rules it violates."""
    critical_rules = {"corrupt": is_corrupt()} | {
        f"missing_{key}": ~is_not_blank(key) for key in MANDATORY_KEYS
    }
    rules = critical_rules | {
        "invalid_amount": ~has_valid_amount(),
        "unexpected_status": is_unexpected(standardise_code("order_status"), statuses),
        "missing_date": F.col("order_date").isNull(),
        "future_date": F.col("order_date") > F.col("_ingestion_timestamp"),
    }
    violations = [F.when(rule, name) for name, rule in rules.items()]
    return bronze_df.where(any_of(rules.values())).select(
        "seq",
        "order_id",
        "_source_file",
        F.concat_ws(",", *violations).alias("failed_rules"),
        sum(name.isNotNull().cast("int") for name in violations).alias("failed_count"),
        F.when(any_of(critical_rules.values()), CRITICAL)
        .otherwise(WARNING)
        .alias("severity"),
    )


def find_duplicate_orders(bronze_df: DataFrame) -> DataFrame:
    """Return duplicate order ids, labelled RESENT if their payloads match, else CONFLICTING.

    Rows are shuffled once, by order id. Only hot keys with too many rows for one task, such as null
    or a placeholder, need a second shuffle. Detecting them costs a scan of the id column.
    """
    payload_cols = [name for name in ORDER_FEED.names if name != "order_id"]
    df = bronze_df.select(
        "order_id", *payload_cols, INGESTION_DATE, "_ingestion_timestamp"
    )
    hot_keys = HotKeys.find(df, "order_id")
    stats_df = _aggregate_order_versions(df.where(~hot_keys.is_hot()), payload_cols)
    if hot_keys:
        stats_df = stats_df.unionByName(
            _aggregate_skewed_order_versions(df.where(hot_keys.is_hot()), payload_cols)
        )
    duplicate_type = F.when(F.col("distinct_versions") == 1, "RESENT").otherwise(
        "CONFLICTING"
    )
    return stats_df.where(F.col("row_count") > 1).withColumn("kind", duplicate_type)


def _aggregate_order_versions(df: DataFrame, payload_cols: Sequence[str]) -> DataFrame:
    """Compute stats per order id. The highest dense rank by `payload_cols` is the version count."""
    payload_window = Window.partitionBy(*hash_prefixed_key("order_id")).orderBy(
        *payload_cols
    )
    full_window = payload_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The hash only speeds up the sort. Partitioning by the id alone keeps it out of the shuffle.
    ranked_df = df.repartition("order_id").select(
        "order_id",
        F.count("*").over(full_window).alias("row_count"),
        F.dense_rank().over(payload_window).cast("long").alias("distinct_versions"),
        F.size(F.collect_set(INGESTION_DATE).over(full_window))
        .cast("long")
        .alias("ingestion_dates"),
        F.min("_ingestion_timestamp").over(full_window).alias("first_loaded"),
        F.max("_ingestion_timestamp").over(full_window).alias("last_loaded"),
        F.row_number().over(payload_window).alias("place"),
    )
    return ranked_df.where(F.col("place") == F.col("row_count")).drop("place")


def _aggregate_skewed_order_versions(
    df: DataFrame, payload_cols: Sequence[str]
) -> DataFrame:
    """Two-stage `_aggregate_order_versions` that first spreads a hot key's versions across tasks."""
    is_date_group = F.col("is_date")
    return (
        df.groupingSets(
            [["order_id", *payload_cols], ["order_id", INGESTION_DATE]],
            *["order_id", *payload_cols, INGESTION_DATE],
        )
        .agg(
            (F.grouping(INGESTION_DATE) == 0).alias("is_date"),
            F.count("*").alias("rows"),
            F.min("_ingestion_timestamp").alias("first"),
            F.max("_ingestion_timestamp").alias("last"),
        )
        .groupBy("order_id")
        .agg(
            F.sum(F.when(is_date_group, F.col("rows"))).alias("row_count"),
            F.count_if(~is_date_group).alias("distinct_versions"),
            F.count_if(is_date_group).alias("ingestion_dates"),
            F.min("first").alias("first_loaded"),
            F.max("last").alias("last_loaded"),
        )
    )


def build_file_scorecard(bronze_df: DataFrame) -> DataFrame:
    """Summarise data quality issues per source file. `loads` > 1 means the file was reloaded."""
    issues = {
        "corrupt_rows": is_corrupt(),
        "missing_key_rows": ~is_corrupt() & ~has_required_keys(),
        "invalid_amount_rows": is_usable() & ~has_valid_amount(),
    }
    file_keys = ["_source_system", "_source_file"]
    # Rows with the same `seq` are exact duplicates, so duplicate counts can be summed across loads.
    loads_df = bronze_df.groupBy(*file_keys, "_ingestion_timestamp").agg(
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(name) for name, condition in issues.items()),
        F.count_distinct("seq").alias("distinct_rows"),
    )
    return loads_df.groupBy(*file_keys).agg(
        F.sum("rows").alias("row_count"),
        *(F.sum(name).alias(name) for name in issues),
        (sum(F.sum(name) for name in issues) / F.sum("rows")).alias("bad_share"),
        F.count("*").alias("loads"),
        F.min("_ingestion_timestamp").alias("first_loaded"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
    )


def compute_arrival_delays(bronze_df: DataFrame) -> DataFrame:
    """Summarise the lag in days between order date and ingestion date for each batch.

    Percentiles are exact. They are computed from a per-batch histogram of whole days, whose size
    is bounded by the date range.
    """
    lag, frequency = F.col("lag"), F.col(FREQUENCY)
    lags_df = bronze_df.where(~is_corrupt()).withColumn(
        "lag", F.datediff(INGESTION_DATE, F.to_date("order_date"))
    )
    running_window = Window.partitionBy(*BATCH_KEYS).orderBy("lag")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_count = F.sum(F.when(lag >= 0, frequency))
    lag_buckets = {
        "undated_rows": lag.isNull(),
        "future_rows": lag < 0,
        "same_day_rows": lag == 0,
        "late_rows": lag > 0,
    }

    def percentile(percent: int) -> Column:
        position = quantile_position(Fraction(percent, 100), F.col("ranked"))
        return F.min(F.when(F.col("up_to") >= position, lag)).alias(
            f"p{percent}_lag_days"
        )

    return (
        histogram(lags_df, BATCH_KEYS, "lag")
        .withColumns(
            {
                "up_to": valid_count.over(running_window),
                "ranked": valid_count.over(full_window),
            }
        )
        .groupBy(*BATCH_KEYS)
        .agg(
            F.sum(frequency).alias("row_count"),
            *(
                total(F.when(condition, frequency)).alias(name)
                for name, condition in lag_buckets.items()
            ),
            percentile(95),
            percentile(99),
            F.max(F.when(lag >= 0, lag)).alias("max_lag_days"),
        )
    )


def find_join_key_issues(
    orders_df: DataFrame, dim_df: DataFrame, join_key: str = "customer_id"
) -> DataFrame:
    """Return the keys whose orders would be dropped or fan out in a join to current dimension rows."""
    order_counts_df = orders_df.groupBy(join_key).agg(F.count("*").alias("order_count"))
    dim_counts_df = dim_df.groupBy(join_key).agg(
        F.count_if("is_current").alias("current")
    )
    current_count = F.zeroifnull("current")
    problem = F.when(F.col("current").isNull(), "UNKNOWN").when(
        current_count == 0, "NO_CURRENT"
    )
    return (
        order_counts_df.join(dim_counts_df, join_key, "left")
        .where(current_count != 1)
        .select(
            join_key,
            problem.otherwise("FAN_OUT").alias("problem"),
            "order_count",
            current_count.alias("current_rows"),
            (F.col("order_count") * current_count).alias("joined_rows"),
        )
    )


def find_near_miss_keys(
    orders_df: DataFrame, dim_df: DataFrame, join_key: str = "customer_id"
) -> DataFrame:
    """Return unmatched join keys that differ from a dimension key only in case or whitespace.

    `candidates` counts the matching dimension keys, and `suggested_key` is the smallest of them.
    """
    dim_keys_df = dim_df.select(join_key).distinct()
    candidates_df = dim_keys_df.groupBy(
        normalise_for_matching(join_key).alias("_spelling")
    ).agg(F.min(join_key).alias("suggested_key"), F.count("*").alias("candidates"))
    return (
        orders_df.groupBy(join_key)
        .agg(F.count("*").alias("order_count"))
        .join(dim_keys_df, join_key, "left_anti")
        .join(candidates_df, normalise_for_matching(join_key) == F.col("_spelling"))
        .drop("_spelling")
    )
