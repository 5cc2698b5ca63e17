"""Metadata-driven data quality checks, configured in a rules table."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.operators.joins import lookup_join
from orderlake.quality.checks import (
    CRITICAL,
    FAILED,
    WARNING,
    Check,
    NoDuplicates,
    NoNulls,
    NotEmpty,
    ValidRows,
    run_checks,
)
from orderlake.schemas import DOUBLE, STRING, LONG, make_fields
from orderlake.sources.parquet import read_table
from orderlake.sources.scratch import create_scratch_folder

SKIPPED = "SKIPPED"

# Columns that define a rule's check. Rules with the same definition are evaluated only once.
_DEFINITION_COLUMNS = ("table_name", "check_type", "column_name", "allowed_values")

_RESULTS_SCHEMA = StructType(make_fields(check=STRING, status=STRING, measured=DOUBLE))


def run_rules(
    rules_df: DataFrame, tables: Mapping[str, DataFrame], checks_per_job: int = 200
) -> DataFrame:
    """Run the rules and return one result per rule, with a gate decision per table.

    A rule with an unknown or incompatible table, column or check type is SKIPPED and does not block
    other rules. Each check adds to the query plan, so checks are fetched and run in batches of
    `checks_per_job`.
    """
    default_severity = F.when(F.col("check_type") == ValidRows.kind, WARNING).otherwise(
        CRITICAL
    )
    definition_hash = F.sha2(F.to_json(F.struct(*_DEFINITION_COLUMNS)), 256)
    rules_df = rules_df.withColumns(
        {"severity": F.coalesce("severity", default_severity), "check": definition_hash}
    )
    definition_iter = (
        rules_df.select("check", *_DEFINITION_COLUMNS).distinct().toLocalIterator()
    )
    scratch_dir = create_scratch_folder(rules_df.sparkSession)
    while definitions := list(islice(definition_iter, checks_per_job)):
        if report_dfs := _build_reports(definitions, tables):
            reduce(DataFrame.unionByName, report_dfs).write.mode("append").parquet(
                scratch_dir
            )

    results_df = read_table(rules_df.sparkSession, scratch_dir, _RESULTS_SCHEMA)
    critical_failure = F.col("status").eqNullSafe(FAILED) & (
        F.col("severity") == CRITICAL
    )
    return lookup_join(rules_df, results_df, "check", "left").select(
        "rule_id",
        "table_name",
        F.coalesce("status", F.lit(SKIPPED)).alias("status"),
        "severity",
        F.col("measured").cast(LONG),
        (~F.bool_or(critical_failure).over(Window.partitionBy("table_name"))).alias(
            "table_may_proceed"
        ),
    )


def _build_reports(
    definitions: list[Row], tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Build one report per table, skipping rule definitions that cannot run."""
    checks_by_table: dict[str, dict[str, Check]] = defaultdict(dict)
    for rule in definitions:
        if rule.table_name in tables and (
            check := _to_check(rule, tables[rule.table_name].schema)
        ):
            checks_by_table[rule.table_name][rule.check] = check
    return [
        run_checks(tables[name], name, list(checks_by_hash.values())).select(
            F.lit(list(checks_by_hash))[F.col("position")].alias("check"),
            "status",
            "measured",
        )
        for name, checks_by_hash in checks_by_table.items()
    ]


def _to_check(rule: Row, schema: StructType) -> Check | None:
    if rule.check_type == NotEmpty.kind:
        return NotEmpty()
    if rule.column_name not in schema.names:
        return None
    if rule.check_type == NoNulls.kind:
        return NoNulls(rule.column_name)
    if rule.check_type == NoDuplicates.kind:
        return NoDuplicates(rule.column_name)
    if (
        rule.check_type == ValidRows.kind
        and schema[rule.column_name].dataType == STRING
    ):
        return ValidRows(rule.column_name, rule.allowed_values or [])
    return None
