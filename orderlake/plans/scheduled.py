"""Scheduled load: ingest new files into bronze, then clean the run date's partition into silver."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from orderlake.errors import EmptyBatch
from orderlake.functions.csv_lines import STRICT_TIME_FORMATS
from orderlake.plans.silver import SilverReport, load_silver
from orderlake.schemas import ORDER_FEED, build_bronze_schema
from orderlake.sources.files import list_matching_names, write_state_file
from orderlake.sources.parquet import read_partitions
from orderlake.streaming.ingest import build_ingest_writer, read_load_times
from orderlake.streaming.runner import run_available_now

log = logging.getLogger(__name__)


def run_scheduled_load(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    silver_path: str,
    progress_path: str,
    source_system: str,
    run_time: datetime | str,
    time_formats: Sequence[str] = STRICT_TIME_FORMATS,
) -> dict[date, SilverReport]:
    """Load unprocessed files and return a report for each silver date partition written.

    Rows are stamped with `run_time` regardless of file age. An interrupted run is completed by the
    next one, using its original run time. A run with no clean rows is logged and blocks no others.
    """
    paths = (landing_path, bronze_path, progress_path)
    run_available_now(
        build_ingest_writer(
            spark, *paths, source_system, run_time, time_formats=time_formats
        )
    )

    cleaned_markers_path = f"{progress_path}/cleaned"
    pending_loads = read_load_times(
        spark,
        progress_path,
        without=list_matching_names(spark, f"{cleaned_markers_path}/*"),
    )
    if not pending_loads:
        log.warning("No file is new in %s, so silver is left as it is", landing_path)
    reports = {}
    for load_date in sorted({loaded_at.date() for loaded_at in pending_loads.values()}):
        bronze = read_partitions(
            spark, bronze_path, [load_date], build_bronze_schema(ORDER_FEED)
        )
        loads = {
            name: loaded_at
            for name, loaded_at in pending_loads.items()
            if loaded_at.date() == load_date
        }
        try:
            reports[load_date] = load_silver(bronze, silver_path, max(loads.values()))
        except EmptyBatch as exc:
            log.warning("The run of %s has no clean row: %s", load_date, exc)
        for name in loads:
            write_state_file(
                spark, f"{cleaned_markers_path}/{name}", {"date": load_date.isoformat()}
            )
    return reports
