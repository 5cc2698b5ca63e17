"""Dimension job: merge updates into a stored SCD Type 2 dimension.

The result is always written to a new path, so the input dimension is never modified and readers
can be switched over once the job has succeeded.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import ColumnNames, any_null, names
from orderlake.operators.history import (
    CHANGE_TYPE,
    EFFECTIVE_DATE,
    REFUSED,
    apply_changes,
    as_single_batch,
    plan_changes,
    latest_update_per_key_and_day,
    plan_removals,
)
from orderlake.quality.checks import NoDuplicates, enforce_checks, run_checks
from orderlake.sources.parquet import create_table
from orderlake.sources.scratch import materialize

log = logging.getLogger(__name__)

NO_KEY = "NO_KEY"


@dataclass(frozen=True)
class MergeReport:
    """Merge result. `outcomes` counts NEW, CHANGED, UNCHANGED, REMOVED, REFUSED and NO_KEY rows."""

    outcomes: dict[str, int]
    refused_updates: DataFrame
    keyless_updates: DataFrame
    dimension: DataFrame


def run_merge(
    spark: SparkSession,
    dimension_path: str,
    updates_path: str,
    output_path: str,
    key: ColumnNames,
    tracked: Sequence[str],
    effective_date: date | str | None,
    run_time: datetime | str,
    ranking: ColumnNames | None = None,
) -> MergeReport:
    """Merge the updates and write the full new dimension to `output_path`.

    If `effective_date` is set, the updates form one batch and the latest update per key is used.
    If it is None, updates are batched by their own effective date, and the result is equivalent to
    merging those batches in date order. `ranking` determines which update is the latest.
    """
    dimension = spark.read.parquet(dimension_path)
    updates = spark.read.parquet(updates_path)
    if effective_date is None:
        batches = latest_update_per_key_and_day(updates, key, ranking)
    else:
        batches = as_single_batch(updates, key, effective_date, ranking)

    planned_changes = plan_changes(dimension, batches, key, tracked)
    return _execute_merge(
        dimension, planned_changes, updates, output_path, key, run_time
    )


def run_snapshot_merge(
    spark: SparkSession,
    dimension_path: str,
    snapshot_path: str,
    output_path: str,
    key: ColumnNames,
    tracked: Sequence[str],
    snapshot_date: date | str,
    run_time: datetime | str,
    ranking: ColumnNames | None = None,
) -> MergeReport:
    """Merge a full snapshot like `run_merge`, and close the versions of keys missing from it.

    A snapshot with no keys is far more likely a failed export than a deletion of every member, so
    it is logged as an error and the dimension is left unchanged.
    """
    dimension = spark.read.parquet(dimension_path)
    snapshot = spark.read.parquet(snapshot_path)
    snapshot_batch = as_single_batch(snapshot, key, snapshot_date, ranking)
    planned_changes = plan_changes(dimension, snapshot_batch, key, tracked)
    if snapshot.where(~any_null(key)).isEmpty():
        log.error("The snapshot %s is empty, so no version is closed", snapshot_path)
    else:
        removals = plan_removals(
            dimension, snapshot.select(*names(key)).distinct(), key, snapshot_date
        )
        planned_changes = planned_changes.unionByName(
            removals, allowMissingColumns=True
        )
    return _execute_merge(
        dimension, planned_changes, snapshot, output_path, key, run_time
    )


def _execute_merge(
    dimension: DataFrame,
    planned_changes: DataFrame,
    updates: DataFrame,
    output_path: str,
    key: ColumnNames,
    run_time: datetime | str,
) -> MergeReport:
    planned_changes = materialize(planned_changes)
    enforce_checks(
        run_checks(
            planned_changes, "updates", [NoDuplicates((*names(key), EFFECTIVE_DATE))]
        )
    )

    null_key_updates = updates.where(any_null(key))
    change_types = planned_changes.select(CHANGE_TYPE).union(
        null_key_updates.select(F.lit(NO_KEY))
    )
    outcome_counts = dict(change_types.groupBy(CHANGE_TYPE).count().collect())
    level = (
        logging.WARNING if outcome_counts.keys() & {REFUSED, NO_KEY} else logging.INFO
    )
    log.log(level, "Updates for %s: %s", output_path, outcome_counts)

    merged = create_table(
        apply_changes(dimension, planned_changes, key, run_time), output_path
    )
    columns = dict.fromkeys([*updates.columns, EFFECTIVE_DATE])
    rejected_updates = planned_changes.where(F.col(CHANGE_TYPE) == REFUSED).select(
        *columns
    )
    return MergeReport(outcome_counts, rejected_updates, null_key_updates, merged)
