"""Streaming bronze ingestion that loads each landing file exactly once."""

from collections.abc import Collection, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlake.functions.csv_lines import STRICT_TIME_FORMATS
from orderlake.functions.dates import as_time, timestamp_literal
from orderlake.plans.bronze import parse_files, with_lineage
from orderlake.schemas import BOOLEAN, LOAD_ID, ORDER_FEED, STRING, LONG, make_fields
from orderlake.sources.files import (
    list_matching_names,
    read_state_file,
    write_state_file,
)
from orderlake.sources.landing import inspect_files, read_lines
from orderlake.sources.parquet import append_load, read_or_empty, read_table
from orderlake.streaming.runner import (
    build_foreach_batch_writer,
    build_file_reader,
    make_load_id,
)

_FILE_LOG_SCHEMA = StructType(
    make_fields(file_name=STRING, header=STRING, accepted=BOOLEAN, data_lines=LONG)
)


def build_ingest_writer(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    progress_path: str,
    source_system: str,
    run_time: datetime | str | None = None,
    *,
    schema: StructType = ORDER_FEED,
    by_name: bool = False,
    time_formats: Sequence[str] = STRICT_TIME_FORMATS,
    manifest: DataFrame | None = None,
    full_names: bool = False,
) -> DataStreamWriter:
    """Build a writer that ingests new files under `source_path` the same way as `run_bronze`.

    Each micro-batch uses `run_time` as its ingestion timestamp, defaulting to its UTC start time.
    The timestamp is persisted before any rows are written and reused on retry. Each batch writes to
    its own `LOAD_ID` subpartition within each ingestion date, which a retry overwrites.
    """

    def ingest_batch(lines_df: DataFrame, query_id: str, batch_id: int) -> None:
        load_id = make_load_id(query_id, batch_id)
        loaded_at = timestamp_literal(
            _get_or_record_run_time(spark, f"{progress_path}/loads/{load_id}", run_time)
        )
        files_df = inspect_files(
            lines_df,
            _read_batch_file_list(spark, progress_path, batch_id),
            schema,
            by_name,
        )
        files_df = with_lineage(
            files_df, source_system, loaded_at, manifest, full_names
        )
        file_log_path = f"{progress_path}/files/{LOAD_ID}={load_id}"
        files_df.write.mode("overwrite").parquet(file_log_path)
        report = parse_files(
            lines_df,
            read_table(spark, file_log_path, files_df.schema),
            schema,
            time_formats,
        )
        append_load(report.rows, bronze_path, load_id)

    lines_df = read_lines(build_file_reader(spark), source_path)
    return build_foreach_batch_writer(lines_df, ingest_batch, f"{progress_path}/stream")


def read_file_log(spark: SparkSession, progress_path: str) -> DataFrame:
    """Read the log of processed files, with each file's header and whether it was accepted."""
    return read_or_empty(spark, f"{progress_path}/files", _FILE_LOG_SCHEMA)


def read_load_times(
    spark: SparkSession, progress_path: str, without: Collection[str] = ()
) -> dict[str, datetime]:
    """Return the recorded run times keyed by `LOAD_ID`, excluding the IDs in `without`."""
    load_ids = set(list_matching_names(spark, f"{progress_path}/loads/*")).difference(
        without
    )
    states = {
        load_id: read_state_file(spark, f"{progress_path}/loads/{load_id}")
        for load_id in load_ids
    }
    return {
        load_id: as_time(state["run_time"])
        for load_id, state in states.items()
        if state
    }


def _get_or_record_run_time(
    spark: SparkSession, path: str, run_time: datetime | str | None
) -> str:
    if not (state := read_state_file(spark, path)):
        state = {
            "run_time": as_time(run_time or datetime.now(timezone.utc)).isoformat()
        }
        write_state_file(spark, path, state)
    return state["run_time"]


def _read_batch_file_list(
    spark: SparkSession, progress_path: str, batch_id: int
) -> DataFrame:
    """Read a micro-batch's file paths from the file source log, which also lists empty files."""
    log_file = f"{progress_path}/stream/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries_df = spark.read.schema("path string, batchId long").json(log_file)
    return entries_df.where(F.col("batchId") == batch_id).select("path")
