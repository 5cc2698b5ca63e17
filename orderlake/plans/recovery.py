"""Recovery job: recover orders by reparsing the corrupt records in bronze."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.recovery import (
    KNOWN_SEPARATORS,
    KNOWN_TIME_FORMATS,
    RECOVERED,
    get_recovered_rows,
    reparse_corrupt_rows,
)
from orderlake.sources.parquet import rebuild_date_partitions
from orderlake.sources.scratch import materialized

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecoveryReport:
    """Row counts by outcome, and DataFrames over the full recovered and quarantine tables."""

    outcomes: dict[str, int]
    recovered: DataFrame
    quarantine: DataFrame


def run_recovery(
    bronze: DataFrame,
    recovered_path: str,
    quarantine_path: str,
    time_formats: Sequence[str] = KNOWN_TIME_FORMATS,
    separators: Sequence[str] = KNOWN_SEPARATORS,
) -> RecoveryReport:
    """Route each corrupt `bronze` row to the recovered or quarantine table. Bronze is not modified.

    Recovered rows keep their lineage and the bronze schema, so the silver job can read them. The
    rest are quarantined intact with their `outcome`. Both tables are overwritten for the dates in
    `bronze`, so reruns are idempotent, and a rerun with more formats can move rows out of quarantine.
    """
    with materialized(
        reparse_corrupt_rows(bronze, time_formats, separators)
    ) as reparsed:
        outcome_counts = dict(reparsed.groupBy("outcome").count().collect())
        log.info("Corrupt lines by outcome: %s", outcome_counts)
        return RecoveryReport(
            outcome_counts,
            rebuild_date_partitions(
                get_recovered_rows(reparsed), recovered_path, source=bronze
            ),
            rebuild_date_partitions(
                reparsed.where(F.col("outcome") != RECOVERED),
                quarantine_path,
                source=bronze,
            ),
        )
