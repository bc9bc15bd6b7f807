"""Ingest static transit feed (GTFS) snapshots into stop, route and timetable tables by snapshot date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.ingest.feed_members import (
    REQUIRED_MEMBERS,
    ROUTES_MEMBER,
    RUNS_MEMBER,
    STOP_TIMES_MEMBER,
    STOPS_MEMBER,
    FeedMember,
    check_members,
    member_status,
    member_names_pattern,
    report_members,
    stage_member,
    unpack_members,
)
from spokehouse.operators.branches import run_in_parallel
from spokehouse.operators.checkpoints import checkpoint_rows, materialize_with_stats
from spokehouse.operators.harmonize import parse_headers, split_records
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.archives import (
    FEED_PRIORITY_COLUMNS,
    filter_archives_by_date,
    select_preferred_archives,
    choose_feed_archives,
    parse_feed_archive_names,
    with_content,
)
from spokehouse.plans.routing import FALLBACK_TABLE
from spokehouse.schemas import FEED_SNAPSHOT_KEY, ROUTES, STOPS, TableSpec
from spokehouse.sinks.load_log import LoadRun
from spokehouse.sinks.staging import LoadResult, load_rows
from spokehouse.sinks.warehouse import Table, Warehouse
from spokehouse.sources.archives import (
    explode_records,
    list_members,
    read_blocks,
    repartition_blocks,
)
from spokehouse.sources.tables import read_table
from spokehouse.sources.unzip import no_members, top_level_members

EXTRA_MEMBERS = TableSpec(
    FALLBACK_TABLE,
    {
        "feed_id": "bigint",
        "gtfs_snapshot_date": "date",
        "member": "string",
        "record_no": "bigint",
        "column_names": "array<string>",
        "field_values": "array<string>",
    },
)


def _load_members[Result](
    archives: DataFrame,
    warehouse: Warehouse,
    members: tuple[FeedMember, ...],
    snapshot_date: date | None,
    load_fn: Callable[[DataFrame, Table], Result],
) -> list[Result]:
    """Unpack the selected archives once, then stage, load (with ``load_fn``) and log the members in parallel."""
    filtered_archives = filter_archives_by_date(archives, snapshot_date)
    blocks = unpack_members(
        filtered_archives, choose_feed_archives(filtered_archives), members
    )
    run = LoadRun.start(warehouse)

    def load_member(member: FeedMember) -> Result:
        staged = stage_member(blocks, member, warehouse)
        result = load_fn(staged.accepted, warehouse.table(member.table))
        outcomes = member_status(blocks, (member,)).withColumn(
            "problem", F.expr("nullif(status, 'ok')")
        )
        run.log(member.table, outcomes, staged.folder)
        return result

    load_tasks = (partial(load_member, member) for member in members)
    return run_in_parallel(
        warehouse.spark,
        *load_tasks,
        partial(report_members, blocks, members, warehouse),
    )[:-1]


def append_snapshots(
    archives: DataFrame,
    warehouse: Warehouse,
    members: tuple[FeedMember, ...] = REQUIRED_MEMBERS,
    snapshot_date: date | None = None,
) -> list[LoadResult]:
    """Append the selected snapshots' members, optionally for one date. Missing members are reported and skipped."""
    return _load_members(archives, warehouse, members, snapshot_date, load_rows)


def reload_snapshots(
    archives: DataFrame,
    warehouse: Warehouse,
    members: tuple[FeedMember, ...] = REQUIRED_MEMBERS,
    snapshot_date: date | None = None,
) -> list[DataFrame]:
    """Overwrite or insert every non-empty snapshot, so reruns do not create duplicates.

    Returns one DataFrame per member, listing the loaded snapshots with an ``action`` of ``replaced`` or ``added``.
    """

    def replace_snapshots(df: DataFrame, table: Table) -> DataFrame:
        existing = (
            table.read()
            .select(*FEED_SNAPSHOT_KEY)
            .distinct()
            .withColumn("action", F.lit("replaced"))
        )
        incoming = df.select(*FEED_SNAPSHOT_KEY).distinct()
        actions = checkpoint_rows(
            incoming.join(existing, FEED_SNAPSHOT_KEY, "left").fillna(
                {"action": "added"}
            )
        )
        table.replace_slices(df, actions.select(*FEED_SNAPSHOT_KEY), clustered=True)
        return actions

    return _load_members(archives, warehouse, members, snapshot_date, replace_snapshots)


def latest_intact_archives(archives: DataFrame) -> DataFrame:
    """Return the latest intact archive for each feed. Older archives are opened only if the latest is corrupt."""
    listing = (
        parse_feed_archive_names(archives)
        .filter("gtfs_snapshot_date IS NOT NULL")
        .select("feed_id", *FEED_PRIORITY_COLUMNS)
    )

    def check_integrity(candidates: DataFrame) -> DataFrame:
        contents = with_content(archives, candidates.select(*listing.columns))
        return list_members(contents, no_members).select(*listing.columns, "intact")

    latest = materialize_with_stats(
        check_integrity(
            select_preferred_archives(listing, ["feed_id"], FEED_PRIORITY_COLUMNS)
        ),
        broken="count_if(NOT intact)",
    )
    selected = latest.rows.filter("intact").select("archive_id", *FEED_SNAPSHOT_KEY)
    if not latest.metrics["broken"]:
        return selected
    fallbacks = check_integrity(
        lookup_join(
            listing,
            latest.rows.filter("NOT intact").select("feed_id"),
            ["feed_id"],
            "semi",
        )
    )
    return selected.union(
        select_preferred_archives(
            fallbacks.filter("intact"), ["feed_id"], FEED_PRIORITY_COLUMNS
        ).select(*selected.columns)
    )


def load_extra_members(archives: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the fallback table with the extra ``.txt`` members of each feed's latest intact archive, as strings."""
    member_filter = top_level_members(
        rf"(?!(?:{member_names_pattern(REQUIRED_MEMBERS)})\Z).*\.txt"
    )
    blocks = repartition_blocks(
        read_blocks(
            with_content(archives, latest_intact_archives(archives)), member_filter
        )
    )
    records = split_records(explode_records(parse_headers(blocks))).filter(
        "defect IS NULL"
    )
    extra_records = records.selectExpr(
        *FEED_SNAPSHOT_KEY,
        "lower(member_name) AS member",
        "record_no",
        "names AS column_names",
        "transform(cells, cell -> nullif(cell, '')) AS field_values",
    )
    return warehouse.replace(EXTRA_MEMBERS.name, extra_records)


def _ingest_and_read(
    spark: SparkSession, data_dir: str, member: FeedMember
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    append_snapshots(read_table(spark, data_dir, "feed_archives"), warehouse, (member,))
    return warehouse.table(member.table).read()


def feed_stops_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed snapshots into an empty warehouse and return the stops table."""
    return _ingest_and_read(spark, data_dir, STOPS_MEMBER)


def feed_routes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed snapshots into an empty warehouse and return the routes table."""
    return _ingest_and_read(spark, data_dir, ROUTES_MEMBER)


def feed_runs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed snapshots and return the typed vehicle runs (``trips.txt``)."""
    return _ingest_and_read(spark, data_dir, RUNS_MEMBER)


def feed_stop_times_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed snapshots and return the typed stop times, in seconds since midnight."""
    return _ingest_and_read(spark, data_dir, STOP_TIMES_MEMBER)


def feed_member_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check snapshots for missing required members or columns before loading."""
    return check_members(read_table(spark, data_dir, "feed_archives"))


def feed_extra_members_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load extra members, such as trips and stop times, as strings and return the fallback table."""
    warehouse = Warehouse.scratch(spark)
    load_extra_members(read_table(spark, data_dir, "feed_archives"), warehouse)
    return warehouse.table(EXTRA_MEMBERS).read()


def feed_snapshot_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the landed snapshots into the stop and route histories, then summarize every snapshot in both."""
    warehouse = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        lambda: warehouse.table(STOPS).append(
            read_table(spark, data_dir, "stop_history")
        ),
        lambda: warehouse.table(ROUTES).append(
            read_table(spark, data_dir, "route_history")
        ),
    )
    actions = reload_snapshots(read_table(spark, data_dir, "feed_archives"), warehouse)

    def summarize_snapshots(member: FeedMember, member_actions: DataFrame) -> DataFrame:
        df = warehouse.table(member.table).read()
        counts = df.groupBy(*FEED_SNAPSHOT_KEY).agg(
            F.count("*").alias("row_count"),
            F.expr(f"count(DISTINCT {member.id_column}) AS id_count"),
        )
        return counts.join(member_actions, FEED_SNAPSHOT_KEY, "left").selectExpr(
            f"'{member.table.name}' AS table_name",
            *FEED_SNAPSHOT_KEY,
            "coalesce(action, 'kept') AS action",
            "row_count",
            "id_count",
        )

    stops, routes = map(summarize_snapshots, REQUIRED_MEMBERS, actions)
    return stops.union(routes)
