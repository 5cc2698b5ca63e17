"""The jobs as commands for a scheduler. The exit status is 1 if later jobs must not run."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderlake.errors import JobStopped
from orderlake.functions.csv_lines import STRICT_TIME_FORMATS
from orderlake.functions.dates import as_date, as_time
from orderlake.operators.cleaning import clean_orders
from orderlake.operators.latest import version_ranking
from orderlake.operators.recovery import KNOWN_SEPARATORS, KNOWN_TIME_FORMATS
from orderlake.plans.bronze import run_bronze
from orderlake.plans.dimension import run_merge, run_snapshot_merge
from orderlake.plans.gate import check_table
from orderlake.plans.gold import check_gold, run_gold
from orderlake.plans.incremental import CustomerSummary, DailyRevenue, OrderActivity
from orderlake.plans.medallion import Lakehouse, run_medallion, withdraw_files
from orderlake.plans.recovery import run_recovery
from orderlake.plans.scheduled import run_scheduled_load
from orderlake.plans.silver import load_quarantine, load_silver
from orderlake.quality.checks import DRIFT_THRESHOLD_PCT, enforce_checks
from orderlake.queries.catalog import get_all_queries, get_description
from orderlake.schemas import LINEAGE, ORDER_FEED, build_bronze_schema
from orderlake.session import build_session
from orderlake.sources.literals import create_literal_df
from orderlake.sources.parquet import (
    create_table,
    read_date_range,
    read_table,
    list_partition_dates,
)
from orderlake.streaming.ingest import build_ingest_writer
from orderlake.streaming.runner import read_stream, run_available_now
from orderlake.streaming.updates import build_update_writer

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

_STREAMING_TABLES = {
    "orders": OrderActivity,
    "revenue": DailyRevenue,
    "customers": CustomerSummary,
}


def bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append landed CSV files to bronze."""
    paths = (args.source_path, args.bronze_path)
    stamp = (args.source_system, args.run_time)
    options = {"by_name": args.by_name, "time_formats": args.time_formats}
    if args.progress_path:
        run_available_now(
            build_ingest_writer(spark, *paths, args.progress_path, *stamp, **options)
        )
    else:
        run_bronze(spark, *paths, *stamp, **options)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new landed files once, and clean the date of the run into silver."""
    paths = (args.source_path, args.bronze_path, args.silver_path, args.progress_path)
    run_scheduled_load(
        spark, *paths, args.source_system, args.run_time, args.time_formats
    )


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the corrupt lines of bronze again, under further time formats and separators."""
    bronze_rows = spark.read.parquet(args.bronze_path)
    paths = (args.recovered_path, args.quarantine_path)
    run_recovery(bronze_rows, *paths, args.time_formats, args.separators)


def silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean one ingestion date, or a range of them, into silver."""
    dates = (args.date, args.through or args.date)
    rows = read_date_range(spark, args.bronze_path, *dates)
    if args.recovered_path and list_partition_dates(spark, args.recovered_path):
        rows = rows.unionByName(
            read_date_range(spark, args.recovered_path, *dates), True
        )
    if args.quarantine_path:
        load_quarantine(rows, args.quarantine_path)
    load_silver(rows, args.silver_path, args.run_time)


def gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild both gold tables from silver."""
    check_gold(run_gold(spark, args.silver_path, args.gold_path, args.run_time))


def dimension(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge updates into a type 2 dimension."""
    paths = (args.dimension_path, args.updates_path, args.output_path)
    columns = (args.key, args.tracked)
    run_merge(spark, *paths, *columns, args.effective_date, args.run_time, args.ranking)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a full export into a type 2 dimension, closing the keys that it lacks."""
    paths = (args.dimension_path, args.snapshot_path, args.output_path)
    columns = (args.key, args.tracked)
    run_snapshot_merge(spark, *paths, *columns, args.date, args.run_time, args.ranking)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check any stored table. Tables of the three layers need no options."""
    report = check_table(
        spark,
        args.table_path,
        args.name,
        args.per_date,
        key=args.key,
        mandatory=args.mandatory,
        allowed=args.allowed and {column: values for column, *values in args.allowed},
        threshold_pct=args.drift_threshold,
    )
    enforce_checks(
        create_table(report, args.report_path) if args.report_path else report
    )


def medallion(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take new landed files through bronze and silver to gold."""
    lakehouse = Lakehouse.under(args.lakehouse_path)
    stamp = (args.source_system, args.run_time)
    run_medallion(
        spark, args.source_path, lakehouse, *stamp, time_formats=args.time_formats
    )


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take source files back out of silver and gold, for good. Bronze keeps them."""
    lakehouse = Lakehouse.under(args.lakehouse_path)
    schema = StructType([LINEAGE["_source_file"]])
    files = create_literal_df(spark, [(name,) for name in args.files], schema)
    bronze_rows = read_table(spark, lakehouse.bronze, build_bronze_schema(ORDER_FEED))
    withdraw_files(bronze_rows, lakehouse, files, args.run_time)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the bronze files that are new since the last run into a live table."""
    rows = read_stream(
        spark, args.bronze_path, spark.read.parquet(args.bronze_path).schema
    )
    target = _STREAMING_TABLES[args.table](
        spark, f"{args.state_path}/table", version_ranking(rows)
    )
    run_available_now(
        build_update_writer(clean_orders(rows), target, f"{args.state_path}/progress")
    )
    if args.publish_path:
        create_table(target.read(), args.publish_path)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.output_path:
        create_table(result, args.output_path)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    now = as_time(datetime.now(timezone.utc))

    def add(
        command: Command, *paths: str, epilog: str = ""
    ) -> Callable[..., argparse.Action]:
        sub = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(command=command)
        for path in paths:
            sub.add_argument(path)
        sub.add_argument(
            "--run-time", type=as_time, default=now, help="default: now, in UTC"
        )
        sub.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        return sub.add_argument

    def add_loading(command: Command, *paths: str) -> Callable[..., argparse.Action]:
        option = add(command, "source_path", *paths)
        option("--source-system", required=True)
        option(
            "--time-formats", nargs="+", default=STRICT_TIME_FORMATS, metavar="FORMAT"
        )
        return option

    option = add_loading(bronze, "bronze_path")
    option(
        "--by-name", action="store_true", help="accept any layout that names order_id"
    )
    option(
        "--progress-path",
        help="remember the loaded files here, and load each only once",
    )

    add_loading(load, "bronze_path", "silver_path", "progress_path")

    option = add(recover, "bronze_path", "recovered_path", "quarantine_path")
    option("--time-formats", nargs="+", default=KNOWN_TIME_FORMATS, metavar="FORMAT")
    option("--separators", nargs="+", default=KNOWN_SEPARATORS, metavar="CHARACTER")

    option = add(silver, "bronze_path", "silver_path")
    option("--date", type=as_date, required=True)
    option("--through", type=as_date, help="the last date of a backfill")
    option("--quarantine-path", help="keep the discarded rows here")
    option(
        "--recovered-path",
        help="also read the rows that the recover command wrote here",
    )

    add(gold, "silver_path", "gold_path")

    option = add(dimension, "dimension_path", "updates_path", "output_path")
    option("--key", nargs="+", required=True)
    option("--tracked", nargs="+", required=True)
    option(
        "--effective-date",
        type=as_date,
        help="default: each update's own effective_date",
    )
    option(
        "--ranking",
        nargs="+",
        help="the columns that tell which update of a key is the last",
    )

    option = add(snapshot, "dimension_path", "snapshot_path", "output_path")
    option("--key", nargs="+", required=True)
    option("--tracked", nargs="+", required=True)
    option(
        "--date",
        type=as_date,
        required=True,
        help="the day on which the export was taken",
    )
    option(
        "--ranking", nargs="+", help="the columns that tell which row of a key counts"
    )

    option = add(check, "table_path")
    option("--name", default="orders")
    option("--key", nargs="*", help="the columns that must be unique together")
    option("--mandatory", nargs="*", help="the columns that must not be null")
    option("--allowed", nargs="+", action="append", metavar=("COLUMN", "VALUE"))
    option(
        "--per-date", action="store_true", help="judge each ingestion date on its own"
    )
    option(
        "--drift-threshold", type=float, default=DRIFT_THRESHOLD_PCT, metavar="PERCENT"
    )
    option(
        "--report-path",
        help="a new folder for the results, written even if checks fail",
    )

    add_loading(medallion, "lakehouse_path")

    option = add(withdraw, "lakehouse_path")
    option(
        "--files",
        nargs="+",
        required=True,
        help="the files, as _source_file names them",
    )

    option = add(stream, "bronze_path", "state_path")
    option("--table", choices=_STREAMING_TABLES, required=True)
    option(
        "--publish-path",
        help="a new folder for a plain Parquet copy of the whole table",
    )

    queries = get_all_queries()
    listing = "\n".join(
        f"  {name:27}{get_description(function)}" for name, function in queries.items()
    )
    option = add(query, "data_dir", epilog=f"queries:\n{listing}")
    option("name", choices=queries, metavar="name")
    option(
        "--output-path",
        help="a new folder for the result; by default a preview is shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    try:
        args.command(
            build_session(f"orderlake {args.command.__name__}", args.local), args
        )
    except JobStopped as reason:
        log.error("Stopped: %s", reason)
        return 1
    return 0
