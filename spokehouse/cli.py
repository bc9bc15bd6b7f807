"""Load bike-share trips and transit feeds into a warehouse, refresh its derived tables, and run the named queries."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import UTC, date, datetime
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from spokehouse.catalogue import QUERIES, QUERIES_BY_TOPIC
from spokehouse.ingest import feeds, trip_months
from spokehouse.ingest.dialects import ingest_any_dialect
from spokehouse.ingest.feed_members import REQUIRED_MEMBERS, TIMETABLE_MEMBERS
from spokehouse.ingest.parquet_files import (
    ParquetLoader,
    load_by_file_name,
    load_folder,
)
from spokehouse.ingest.resumable import ResumableIngest
from spokehouse.ingest.trip_archives import ingest_archives_strict
from spokehouse.ingest.trip_files import append_files
from spokehouse.ingest.weekly import run_weekly
from spokehouse.plans.archives import filter_archives_by_months
from spokehouse.plans.months import DEFAULT_MAX_MONTHS, DEFAULT_START_MONTH, RunSettings
from spokehouse.refresh import REFRESH_JOBS
from spokehouse.schemas import ROUTES, STOPS, TRIPS
from spokehouse.session import start_session
from spokehouse.sinks.staging import LOAD_PROBLEMS
from spokehouse.sinks.warehouse import DEFAULT_DATASET, Warehouse
from spokehouse.sources.landing import read_landing, read_unpacked, stream_landing
from spokehouse.sources.tables import LoadedTables, read_table, stream_table
from spokehouse.streaming.archives import follow_feed_archives, follow_trip_archives
from spokehouse.workspace import scratch_scope

# Exit code for a load that completed but skipped some deliveries. Python exits with 1 on a crash, 2 on a usage error.
EXIT_DELIVERIES_SKIPPED = 3

_LOADABLE_TABLES = {spec.name: spec for spec in (TRIPS, STOPS, ROUTES)}
_PUBLISHER_COLUMNS = {"trip_archives": "source_id", "feed_archives": "feed_id"}


def main(argv: list[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    spark = start_session(f"spokehouse {args.command}")
    with scratch_scope():
        return (
            _run_query(args, spark)
            if args.command == "query"
            else _run_load(args, spark)
        )


def _run_load(args: Namespace, spark: SparkSession) -> int:
    warehouse = Warehouse(spark, args.output, args.dataset)
    problems_table = warehouse.table(LOAD_PROBLEMS)
    initial_problem_count = (
        problems_table.read().count() if args.fail_on_problems else None
    )
    is_rejected = args.load(args, warehouse)
    has_new_problems = (
        args.fail_on_problems and problems_table.read().count() > initial_problem_count
    )
    return EXIT_DELIVERIES_SKIPPED if is_rejected or has_new_problems else 0


def _list_queries() -> None:
    for topic, queries in QUERIES_BY_TOPIC.items():
        print(topic)
        for query in queries:
            print(f"  {query.__name__:28}{query.__doc__}")


def _run_query(args: Namespace, spark: SparkSession) -> int:
    tables = args.data
    if args.warehouse:
        tables = LoadedTables(
            Warehouse(spark, args.warehouse, args.dataset), args.data, args.current
        )
    result = QUERIES[args.name](spark, tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
    return 0


def _load_weekly(args: Namespace, warehouse: Warehouse) -> None:
    trip_archives, feed_archives = (
        _archives(args, warehouse.spark, table)
        for table in ("trip_archives", "feed_archives")
    )
    counts = run_weekly(
        trip_archives, feed_archives, warehouse, args.settings, replace=args.replace
    )
    for table, partition, row_count in sorted(counts.collect()):
        print(f"{warehouse.dataset}.{table} {partition} rows={row_count}")


def _load_trips(args: Namespace, warehouse: Warehouse) -> None:
    archives = _archives(
        args, warehouse.spark, "trip_archives", as_stream=args.mode == "follow"
    )
    settings = args.settings
    match args.mode:
        case "append":
            trip_months.append_months(archives, warehouse, settings.months)
        case "backfill":
            trip_months.backfill_months(archives, warehouse, settings)
        case "reload":
            trip_months.reload_months(archives, warehouse, settings.months)
        case "strict":
            ingest_archives_strict(archives, warehouse, settings.months)
        case "detect":
            ingest_any_dialect(
                filter_archives_by_months(archives, settings.months), warehouse
            )
        case "resume":
            ResumableIngest(
                filter_archives_by_months(archives, settings.months), warehouse
            ).finish()
        case "follow":
            follow_trip_archives(archives, warehouse)


def _load_feeds(args: Namespace, warehouse: Warehouse) -> None:
    archives = _archives(
        args, warehouse.spark, "feed_archives", as_stream=args.mode == "follow"
    )
    members = REQUIRED_MEMBERS + (TIMETABLE_MEMBERS if args.with_timetable else ())
    match args.mode:
        case "append":
            feeds.append_snapshots(archives, warehouse, members, args.snapshot_date)
        case "reload":
            feeds.reload_snapshots(archives, warehouse, members, args.snapshot_date)
        case "extra":
            feeds.load_extra_members(archives, warehouse)
        case "follow":
            follow_feed_archives(archives, warehouse)


def _load_csv_files(args: Namespace, warehouse: Warehouse) -> None:
    append_files(*read_unpacked(warehouse.spark, args.folder), warehouse)


def _load_parquet(args: Namespace, warehouse: Warehouse) -> bool:
    """Load staged Parquet files and return whether the target table rejected them."""
    if args.table is None:
        for file in load_by_file_name(args.folder, warehouse):
            print(
                f"{file.object_key} {file.status} {warehouse.dataset}.{file.table} rows={file.rows_loaded}"
            )
        return False
    if args.table in _LOADABLE_TABLES and args.mode == "append":
        load_folder(args.folder, _LOADABLE_TABLES[args.table], warehouse)
        return False
    qualified_name = args.table if "." in args.table else f"{args.dataset}.{args.table}"
    result = ParquetLoader(partial(Warehouse, warehouse.spark, args.output)).load(
        [args.folder], qualified_name, args.mode
    )
    print(f"{result.table_id} rows={result.rows_loaded}")
    return result.refusal is not None


def _refresh_tables(args: Namespace, warehouse: Warehouse) -> None:
    for table in args.tables:
        with scratch_scope():
            REFRESH_JOBS[table](args.data or LoadedTables(warehouse), warehouse)


def _archives(
    args: Namespace, spark: SparkSession, table: str, as_stream: bool = False
) -> DataFrame:
    if args.landing:
        reader = stream_landing if as_stream else read_landing
        return reader(spark, f"{args.landing}/{table}", _PUBLISHER_COLUMNS[table])
    return (stream_table if as_stream else read_table)(spark, args.data, table)


def _parse_args(argv: list[str] | None) -> Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "query"
        and not args.warehouse
        and (args.current or not args.data)
    ):
        parser.error(
            "a query needs --data or --warehouse, and --current needs --warehouse"
        )
    if args.command == "parquet" and args.mode == "truncate" and not args.table:
        parser.error("--mode truncate needs --table")
    if "run_date" in args:
        try:
            args.settings = RunSettings(
                args.run_date, args.start_month, args.max_months
            )
        except ValueError as error:
            parser.error(str(error))
    return args


def _location(text: str) -> str:
    """Make paths absolute, leaving URIs unchanged: Spark resolves relative paths differently for tables and files."""
    if not text.strip():
        raise ArgumentTypeError("a location cannot be empty")
    return text if urlsplit(text).scheme else os.path.abspath(text)


def _build_parser() -> ArgumentParser:
    target_parser = ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--output",
        type=_location,
        required=True,
        help="where staged files and tables are kept",
    )
    target_parser.add_argument(
        "--dataset",
        default=DEFAULT_DATASET,
        help="NAME or CATALOG.NAME (default: %(default)s)",
    )
    target_parser.add_argument(
        "--fail-on-problems",
        action="store_true",
        help="exit with 3 if a delivery was skipped",
    )

    source_parser = ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", type=_location, help="folder of landed ZIP files"
    )
    source_group.add_argument("--data", type=_location, help="folder of input tables")

    parser = ArgumentParser(prog="spokehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    weekly_parser = subparsers.add_parser(
        "weekly",
        parents=[source_parser, target_parser],
        help="load the latest months and the day's feeds",
    )
    weekly_parser.add_argument(
        "--replace",
        action="store_true",
        help="replace months and snapshots instead of appending",
    )
    _add_calendar_arguments(weekly_parser, DEFAULT_MAX_MONTHS)
    weekly_parser.set_defaults(load=_load_weekly)

    trips_parser = subparsers.add_parser(
        "trips", parents=[source_parser, target_parser], help="load trip archives"
    )
    trips_parser.add_argument(
        "mode",
        choices=[
            "append",
            "backfill",
            "reload",
            "strict",
            "detect",
            "resume",
            "follow",
        ],
    )
    _add_calendar_arguments(trips_parser, max_months=None)
    trips_parser.set_defaults(load=_load_trips)

    feeds_parser = subparsers.add_parser(
        "feeds",
        parents=[source_parser, target_parser],
        help="load transit feed snapshots",
    )
    feeds_parser.add_argument("mode", choices=["append", "reload", "extra", "follow"])
    feeds_parser.add_argument(
        "--snapshot-date",
        type=date.fromisoformat,
        help="append or reload this date only",
    )
    feeds_parser.add_argument(
        "--with-timetable",
        action="store_true",
        help="append or reload runs and stop times too",
    )
    feeds_parser.set_defaults(load=_load_feeds)

    csv_parser = subparsers.add_parser(
        "csv", parents=[target_parser], help="append trip CSV files that came unpacked"
    )
    csv_parser.add_argument("folder", type=_location)
    csv_parser.set_defaults(load=_load_csv_files)

    parquet_parser = subparsers.add_parser(
        "parquet", parents=[target_parser], help="load a folder of staged Parquet files"
    )
    parquet_parser.add_argument(
        "--table",
        help="TABLE or DATASET.TABLE, created if missing (default: route by file name)",
    )
    parquet_parser.add_argument(
        "--mode",
        choices=["append", "truncate"],
        default="append",
        help="default: %(default)s",
    )
    parquet_parser.add_argument("folder", type=_location)
    parquet_parser.set_defaults(load=_load_parquet)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[target_parser], help="bring derived tables up to date"
    )
    refresh_parser.add_argument(
        "tables",
        nargs="+",
        choices=REFRESH_JOBS,
        metavar="TABLE",
        help="any of: %(choices)s",
    )
    refresh_parser.add_argument(
        "--data",
        type=_location,
        help="folder of input tables (default: the loaded tables)",
    )
    refresh_parser.set_defaults(load=_refresh_tables)

    query_parser = subparsers.add_parser("query", help="run a named query")
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--data", type=_location, help="folder of input tables")
    query_parser.add_argument(
        "--warehouse",
        type=_location,
        help="read trips, stops, routes and load log from this output",
    )
    query_parser.add_argument(
        "--dataset",
        default=DEFAULT_DATASET,
        help="of the warehouse (default: %(default)s)",
    )
    query_parser.add_argument(
        "--current",
        action="store_true",
        help="take the trips from the refreshed table trips_current",
    )
    query_parser.add_argument(
        "--save",
        type=_location,
        help="new folder for the result as Parquet (default: show some rows)",
    )

    subparsers.add_parser("list", help="list the named queries")
    return parser


def _add_calendar_arguments(parser: ArgumentParser, max_months: int | None) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="default: today in UTC",
    )
    parser.add_argument(
        "--start-month",
        default=DEFAULT_START_MONTH,
        help="YYYYMM (default: %(default)s)",
    )
    parser.add_argument(
        "--max-months",
        type=int,
        default=max_months,
        help=f"default: {max_months or 'no limit'}",
    )
