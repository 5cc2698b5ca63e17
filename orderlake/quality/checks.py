"""Reusable data quality checks, check reports and the quality gate.

Checks are declarative. `run_checks` combines any number of them into one report DataFrame: simple
counts share a scan with a duplicate check, and other checks read only the columns they need.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderlake.errors import CriticalCheckFailed
from orderlake.functions.columns import ColumnNames, any_null, named, names, record
from orderlake.functions.numbers import divide_half_up, total
from orderlake.schemas import INGESTION_DATE

log = logging.getLogger(__name__)

# Severity levels: a failure blocks downstream jobs, raises an alert, or is only logged.
CRITICAL = "CRITICAL"
WARNING = "WARNING"
INFO = "INFO"

PASSED = "PASSED"
FAILED = "FAILED"

# Maximum allowed percentage change in row count between consecutive batches.
DRIFT_THRESHOLD_PCT = 20.0

_FAILURE_LOG_LEVELS = {CRITICAL: logging.ERROR, WARNING: logging.WARNING}


class Check(ABC):
    """Base class for checks, each defining a table metric and how to evaluate it."""

    kind: ClassVar[str]

    @property
    def name(self) -> str:
        return self.kind

    @abstractmethod
    def measure(self, table: DataFrame) -> Column | DataFrame:
        """Return a count expression, which can share a scan, or a one-row, one-column DataFrame."""

    @abstractmethod
    def judge(self, metric: Column) -> Column:
        """Evaluate the metric and return a struct built by `build_check_result`."""


def build_check_result(
    passed: Column,
    severity: str,
    measured: Column,
    actual: Column | str,
    expected: Column | str,
    message: Column | str,
) -> Column:
    """Build a struct of the result columns that a check contributes to the report."""
    return record(
        status=F.when(passed, PASSED).otherwise(FAILED),
        severity=F.lit(severity),
        measured=measured.cast("double"),
        actual=F.lit(actual),
        expected=F.lit(expected),
        message=F.lit(message),
    )


@dataclass(frozen=True)
class NotEmpty(Check):
    """Check that the table has rows. An empty table almost always means an upstream failure."""

    kind = "not_empty"
    severity: str = CRITICAL

    def measure(self, table: DataFrame) -> Column:
        return F.count("*")

    def judge(self, metric: Column) -> Column:
        message = F.format_string("The table holds %d rows", metric)
        return build_check_result(
            metric > 0, self.severity, metric, metric.cast("string"), "> 0", message
        )


@dataclass(frozen=True)
class _ColumnCheck(Check):
    columns: ColumnNames

    @property
    def subject(self) -> str:
        return "+".join(names(self.columns))

    @property
    def name(self) -> str:
        return f"{self.subject}.{self.kind}"


@dataclass(frozen=True)
class NoNulls(_ColumnCheck):
    """Check that none of the columns contain nulls. Blank strings do not count as null."""

    kind = "no_nulls"
    severity: str = CRITICAL

    def measure(self, table: DataFrame) -> Column:
        return F.count_if(any_null(self.columns))

    def judge(self, metric: Column) -> Column:
        return _expect_zero(metric, self.severity, "nulls", f"rows lack {self.subject}")


@dataclass(frozen=True)
class NoDuplicates(_ColumnCheck):
    """Check that the columns form a unique key (nulls compare equal). Duplicates fan out joins."""

    kind = "no_duplicates"
    severity: str = CRITICAL

    def measure(self, table: DataFrame) -> DataFrame:
        return compute_count_metrics(table, {self.kind: self})[0]

    def judge(self, metric: Column) -> Column:
        description = f"rows repeat the {self.subject} of another row"
        return _expect_zero(metric, self.severity, "duplicates", description)


@dataclass(frozen=True)
class ValidValues(_ColumnCheck):
    """Check that a column has only `allowed` values or nulls, counting distinct unexpected values.

    To keep the report short, only the `listed` most frequent unexpected values are shown.
    """

    kind = "valid_values"
    allowed: Collection
    severity: str = WARNING
    listed: int = 10

    def measure(self, table: DataFrame) -> DataFrame:
        value = named(self.subject)
        unexpected_df = table.where(is_unexpected(value, self.allowed))
        counts_df = unexpected_df.groupBy(value.cast("string").alias("value")).count()
        return self.summarise(
            counts_df, counts_df.orderBy(F.desc("count"), "value").limit(self.listed)
        )

    @staticmethod
    def summarise(
        counts_df: DataFrame, top_values_df: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate the value counts and most frequent values into one metric struct per group."""
        examples_df = top_values_df.select(
            *group_cols, F.format_string("'%s'", "value").alias("example")
        )
        return (
            counts_df.select(*group_cols, "count")
            .unionByName(examples_df, allowMissingColumns=True)
            .groupBy(*group_cols)
            .agg(
                record(
                    values=F.count("count"),
                    rows=total("count"),
                    examples=F.sort_array(F.collect_list("example")),
                )
            )
        )

    def judge(self, metric: Column) -> Column:
        num_values = metric["values"]
        examples = F.array_join(metric["examples"], ", ")
        prefix = (
            F.when(num_values > self.listed, ", such as ")
            .when(num_values > 0, ": ")
            .otherwise("")
        )
        return build_check_result(
            num_values == 0,
            self.severity,
            num_values,
            F.format_string("%d unexpected values%s%s", num_values, prefix, examples),
            f"one of {_distinct_non_null(self.allowed)}",
            _format_count(metric["rows"], f"rows have an unexpected {self.subject}"),
        )


@dataclass(frozen=True)
class ValidRows(_ColumnCheck):
    """Like `ValidValues`, but counts invalid rows instead of distinct values to avoid a shuffle."""

    kind = "valid_values"
    allowed: Collection
    severity: str = WARNING

    def measure(self, table: DataFrame) -> Column:
        return F.count_if(is_unexpected(named(self.subject), self.allowed))

    def judge(self, metric: Column) -> Column:
        description = f"rows have an unexpected {self.subject}"
        return _expect_zero(metric, self.severity, "unexpected rows", description)


@dataclass(frozen=True)
class RowCountDrift(Check):
    """Check that the latest batch's row count is within `threshold_pct` of the previous batch's."""

    kind = "row_count_drift"
    batch_column: str = INGESTION_DATE
    threshold_pct: float = DRIFT_THRESHOLD_PCT
    severity: str = WARNING

    def measure(self, table: DataFrame) -> DataFrame:
        batch_counts_df = table.groupBy(named(self.batch_column).alias("batch")).count()
        latest_count = F.zeroifnull(F.max_by("count", "batch"))
        last_two_df = batch_counts_df.orderBy(F.desc("batch")).limit(2)
        return last_two_df.agg(
            record(latest=latest_count, previous=total("count") - latest_count)
        )

    def judge(self, metric: Column) -> Column:
        return evaluate_drift(
            metric["latest"], metric["previous"], self.threshold_pct, self.severity
        )


@dataclass(frozen=True)
class RowCountNear(Check):
    """Check that the table's total row count is within `threshold_pct` of a previous run's."""

    kind = "row_count_drift"
    previous_count: int
    threshold_pct: float = DRIFT_THRESHOLD_PCT
    severity: str = WARNING

    def measure(self, table: DataFrame) -> Column:
        return F.count("*")

    def judge(self, metric: Column) -> Column:
        previous_count = F.lit(self.previous_count).cast("long")
        return evaluate_drift(metric, previous_count, self.threshold_pct, self.severity)


def evaluate_drift(
    count: Column, previous_count: Column, threshold_pct: float, severity: str
) -> Column:
    """Check absolute row count drift against an inclusive threshold. A first batch passes as INFO."""
    scaled_diff = F.abs(count - previous_count) * 100
    rounded_pct = divide_half_up(
        scaled_diff * 10, F.nullifzero(previous_count)
    ) * F.lit(Decimal("0.1"))
    drift_result = build_check_result(
        scaled_diff <= previous_count * F.lit(Decimal(str(threshold_pct))),
        severity,
        F.try_divide(scaled_diff, previous_count),
        F.format_string("%d rows (%s%% change)", count, rounded_pct.cast("string")),
        F.format_string(f"Within {float(threshold_pct)}%% of %d", previous_count),
        F.format_string("The number of rows went from %d to %d", previous_count, count),
    )
    first_batch_result = build_check_result(
        F.lit(True),
        INFO,
        F.lit(None),
        count.cast("string"),
        "N/A (no previous count)",
        "There is no earlier batch to compare with",
    )
    return F.when(previous_count > 0, drift_result).otherwise(first_batch_result)


def is_unexpected(value: Column, allowed: Collection) -> Column:
    """Return whether the value is non-null and not in `allowed`. Nulls in `allowed` are ignored."""
    return value.isNotNull() & ~value.isin(_distinct_non_null(allowed))


def run_checks(table: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Return a report with one row per check, regardless of whether other checks fail.

    `position` is the check's index in `checks`. `may_proceed` is the same on every row and is false
    if any CRITICAL check failed.
    """
    if not checks:
        raise ValueError("there is no check to run")

    checks_by_alias = {
        f"measure_{position}": check for position, check in enumerate(checks)
    }
    count_checks, metric_dfs = {}, []
    for alias, check in checks_by_alias.items():
        if isinstance(check, NoDuplicates) or isinstance(
            metric := check.measure(table), Column
        ):
            count_checks[alias] = check
        else:
            metric_dfs.append(metric.toDF(alias))
    metric_dfs += compute_count_metrics(table, count_checks)
    report_rows = {
        alias: build_report_row(table_name, position, check, F.col(alias))
        for position, (alias, check) in enumerate(checks_by_alias.items())
    }
    report_dfs = (
        df.select(F.inline(F.array(*map(report_rows.get, df.columns))))
        for df in metric_dfs
    )
    return add_gate_decision(reduce(DataFrame.unionByName, report_dfs))


def compute_count_metrics(
    table: DataFrame, checks: Mapping[str, Check], group_cols: Sequence[str] = ()
) -> list[DataFrame]:
    """Compute count and duplicate metrics per group, using the keys of `checks` as column names.

    Returns one DataFrame per duplicate check. The first also contains all the count metrics.
    """
    duplicate_checks = {
        n: check for n, check in checks.items() if isinstance(check, NoDuplicates)
    }
    count_exprs = {
        n: check.measure(table).alias(n)
        for n, check in checks.items()
        if n not in duplicate_checks
    }
    if not duplicate_checks:
        return (
            [table.groupBy(*group_cols).agg(*count_exprs.values())]
            if count_exprs
            else []
        )
    metric_dfs = []
    for alias, check in duplicate_checks.items():
        by_key = table.groupBy(
            *map(named, dict.fromkeys([*group_cols, *names(check.columns)]))
        )
        per_key_df = by_key.agg((F.count("*") - 1).alias(alias), *count_exprs.values())
        metric_dfs.append(
            per_key_df.groupBy(*group_cols).agg(
                *(total(n).alias(n) for n in [alias, *count_exprs])
            )
        )
        count_exprs = {}
    return metric_dfs


def build_report_row(
    table_name: str, position: int, check: Check, metric: Column
) -> Column:
    """Build the report row for a check as a struct."""
    return record(
        table_name=F.lit(table_name),
        position=F.lit(position),
        check_type=F.lit(check.kind),
        check_name=F.lit(f"{table_name}.{check.name}"),
        verdict=check.judge(metric),
    )


def add_gate_decision(report_df: DataFrame) -> DataFrame:
    """Flatten the `verdict` struct and add a per-table `may_proceed` flag."""
    critical_failure = (F.col("status") == FAILED) & (F.col("severity") == CRITICAL)
    decision = ~F.bool_or(critical_failure).over(Window.partitionBy("table_name"))
    return (
        report_df.select("*", "verdict.*")
        .drop("verdict")
        .withColumn("may_proceed", decision)
    )


def log_results(report_df: DataFrame) -> list[Row]:
    """Collect, log and return the results. Failures are logged according to their severity."""

    def batch_suffix(result: Row) -> str:
        return f" on {result[INGESTION_DATE]}" if INGESTION_DATE in result else ""

    results = sorted(
        report_df.collect(),
        key=lambda row: (row.table_name, batch_suffix(row), row.position),
    )
    for result in results:
        level = (
            _FAILURE_LOG_LEVELS.get(result.severity)
            if result.status == FAILED
            else None
        )
        log.log(
            level or logging.INFO,
            "%(check)s %(status)s [%(severity)s]: found %(actual)s, expected %(expected)s",
            result.asDict() | {"check": result.check_name + batch_suffix(result)},
        )
    return results


def may_proceed(report_df: DataFrame) -> bool:
    """Collect and log the report, and return whether downstream jobs may run."""
    return all(result.may_proceed for result in log_results(report_df))


def enforce_checks(report_df: DataFrame) -> list[Row]:
    """Collect and log the report. Raise if a CRITICAL check failed, else return the results."""
    return raise_on_critical(log_results(report_df))


def is_critical_failure(result: Row) -> bool:
    return result.status == FAILED and result.severity == CRITICAL


def raise_on_critical(results: list[Row]) -> list[Row]:
    """Raise `CriticalCheckFailed` if any CRITICAL check failed, else return the results."""
    failures = [
        f"{result.check_name} ({result.actual})"
        for result in results
        if is_critical_failure(result)
    ]
    if failures:
        raise CriticalCheckFailed("critical checks failed: " + ", ".join(failures))
    return results


def _expect_zero(metric: Column, severity: str, unit: str, description: str) -> Column:
    actual = _format_count(metric, unit)
    message = _format_count(metric, description)
    return build_check_result(
        metric == 0, severity, metric, actual, f"0 {unit}", message
    )


def _distinct_non_null(values: Collection) -> list:
    return [value for value in dict.fromkeys(values) if value is not None]


def _format_count(count: Column, suffix: str) -> Column:
    return F.concat(count.cast("string"), F.lit(f" {suffix}"))
