"""Data quality gate jobs: validate an orders table, or its individual batches, before use."""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.order_rules import MANDATORY_KEYS, ORDER_STATUSES
from orderlake.operators.joins import lookup_join
from orderlake.quality.batches import run_batch_checks
from orderlake.quality.checks import (
    DRIFT_THRESHOLD_PCT,
    Check,
    NoDuplicates,
    NoNulls,
    NotEmpty,
    RowCountDrift,
    ValidValues,
    run_checks,
)
from orderlake.quality.monitors import BATCH_KEYS, PASS, STOP, evaluate_batches
from orderlake.schemas import BRONZE_ORDERS, INGESTION_DATE
from orderlake.sources.parquet import (
    truncate_date_partitions,
    rebalance_by_date_if_needed,
    overwrite_date_partitions,
    list_partition_dates,
)
from orderlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Maps a column that identifies a table to that table's unique key. The first match is used.
_KEY_BY_MARKER = {
    "_silver_processed_at": (INGESTION_DATE, "order_id"),
    "avg_order_value": ("order_date", "region"),
    "total_lifetime_revenue": ("customer_id",),
    "order_id": ("order_id",),
}


def build_order_checks(threshold_pct: float = DRIFT_THRESHOLD_PCT) -> list[Check]:
    """Build the standard check suite for an orders table."""
    return build_table_checks(BRONZE_ORDERS.names, threshold_pct=threshold_pct)


def build_table_checks(
    columns: Collection[str],
    key: Sequence[str] | None = None,
    mandatory: Sequence[str] | None = None,
    allowed: Mapping[str, Collection] | None = None,
    threshold_pct: float = DRIFT_THRESHOLD_PCT,
) -> list[Check]:
    """Build the check suite for a table with the given `columns`.

    Omitted settings are inferred from the layer that the columns belong to, if any. Silver is
    unique by ingestion date and order, and each gold table has its own key.
    """

    def filter_existing(*names: str) -> list[str]:
        return [name for name in names if name in columns]

    if key is None:
        key = next(
            (
                table_key
                for marker, table_key in _KEY_BY_MARKER.items()
                if marker in columns
            ),
            (),
        )
    if mandatory is None:
        mandatory = filter_existing(*MANDATORY_KEYS)
    if allowed is None:
        allowed = dict.fromkeys(filter_existing("order_status"), ORDER_STATUSES)
    return [
        NotEmpty(),
        *(NoNulls(name) for name in mandatory),
        *([NoDuplicates(tuple(key))] if key else []),
        *(ValidValues(name, values) for name, values in allowed.items()),
        *(
            RowCountDrift(name, threshold_pct)
            for name in filter_existing(INGESTION_DATE)
        ),
    ]


def check_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    per_date: bool = False,
    **check_options
) -> DataFrame:
    """Run `build_table_checks(**check_options)` on a stored table and report overall or per date."""
    table = spark.read.parquet(path)
    check_runner = run_batch_checks if per_date else run_checks
    return check_runner(
        table, table_name, build_table_checks(table.columns, **check_options)
    )


def publish_passing_batches(bronze: DataFrame, output_path: str) -> DataFrame:
    """Publish the batches without a critical failure, and return the outcome of every batch.

    Partitions for the dates in `bronze` are overwritten, so a rerun removes a batch that now fails.
    """
    spark = bronze.sparkSession
    outcomes = materialize(evaluate_batches(bronze))
    outcome_summary = (
        outcomes.groupBy("outcome")
        .agg(F.count("*"), F.collect_set(INGESTION_DATE))
        .collect()
    )

    failing_dates, passing_dates = set(), set()
    for outcome, batch_count, dates in outcome_summary:
        level = logging.INFO if outcome == PASS else logging.WARNING
        log.log(
            level,
            "%s: %d batches between %s and %s",
            outcome,
            batch_count,
            min(dates),
            max(dates),
        )
        (failing_dates if outcome == STOP else passing_dates).update(dates)

    dates_to_truncate = (failing_dates - passing_dates).intersection(
        list_partition_dates(spark, output_path)
    )
    truncate_date_partitions(spark, output_path, bronze.schema, dates_to_truncate)
    passing_rows = lookup_join(
        bronze, outcomes.where(F.col("outcome") != STOP).select(*BATCH_KEYS), BATCH_KEYS
    )
    overwrite_date_partitions(rebalance_by_date_if_needed(passing_rows), output_path)
    return outcomes
