"""Keep tables up to date with the highest-priority archives landed so far, regardless of arrival order.

A ledger tracks the source archive of each table slice. A micro-batch opens only archives with a higher priority,
replaces their slices, and updates the ledger last. Replaying a batch is therefore idempotent: it either repeats
the same replacement or is a no-op.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokehouse.ingest.feed_members import (
    STOPS_MEMBER,
    report_members,
    stage_member,
    unpack_members,
)
from spokehouse.ingest.trip_archives import (
    report_skipped_months,
    stage_archives,
    find_unreadable_archives,
)
from spokehouse.operators.branches import run_in_parallel
from spokehouse.operators.checkpoints import checkpoint_rows, materialize_with_stats
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.archives import (
    FEED_PRIORITY_COLUMNS,
    TRIP_PRIORITY_COLUMNS,
    select_preferred_archives,
    parse_feed_archive_names,
    parse_trip_archive_names,
)
from spokehouse.schemas import (
    FEED_SNAPSHOT_KEY,
    SOURCE_MONTH_KEY,
    STOPS,
    TRIP_ROWS,
    TableSpec,
)
from spokehouse.sinks.warehouse import Table, Warehouse
from spokehouse.sources.tables import stream_table
from spokehouse.streaming.runner import process_available_batches

LIVE_TRIPS = TRIP_ROWS.variant("trips_live", archive_id="bigint")
LIVE_STOPS = STOPS.variant("stops_live", archive_id="bigint")


@dataclass(frozen=True)
class _PriorityUpsertTable:
    """A table that stores the rows of the highest-priority archive for each ``key``, ranked by ``preference``."""

    warehouse: Warehouse
    spec: TableSpec
    key: list[str]
    preference: list[str]

    def ledger(self) -> Table:
        column_types = {
            **self.spec.columns,
            "is_primary": "boolean",
            "landed_at": "timestamp_ntz",
        }
        columns = {name: column_types[name] for name in [*self.key, *self.preference]}
        return self.warehouse.table(TableSpec(f"{self.spec.name}_ledger", columns))

    def mark_challengers(self, listing_df: DataFrame) -> DataFrame:
        """Add ``is_challenger``: true if the archive's slice is not loaded yet or came from a lower-priority one."""
        priority = f"struct({', '.join(self.preference)})"
        current_df = select_preferred_archives(
            self.ledger().read(), self.key, self.preference
        ).selectExpr(*self.key, f"{priority} AS held")
        joined_df = lookup_join(
            listing_df.select(*self.key, *self.preference), current_df, self.key, "left"
        )
        return checkpoint_rows(
            joined_df.selectExpr(
                "* EXCEPT (held)", f"held IS NULL OR {priority} > held AS is_challenger"
            )
        )

    def settle(self, eligible_df: DataFrame, staged_df: DataFrame) -> None:
        """Overwrite each slice with the staged rows of its highest-priority eligible archive, even if it has none."""
        preferred = materialize_with_stats(
            select_preferred_archives(eligible_df, self.key, self.preference)
        )
        updates_df = lookup_join(staged_df, preferred, ["archive_id"], "semi")
        self.warehouse.table(self.spec).replace_slices(
            updates_df, preferred.rows.select(*self.key), clustered=True
        )
        self.ledger().append(preferred.rows, clustered=True)


def apply_trip_archives(archives_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the months in ``trips_live`` for which this batch has the highest-priority archive so far."""
    target = _PriorityUpsertTable(
        warehouse, LIVE_TRIPS, SOURCE_MONTH_KEY, TRIP_PRIORITY_COLUMNS
    )
    listing_df = target.mark_challengers(parse_trip_archive_names(archives_df))
    is_candidate = "yyyymm IS NOT NULL AND is_challenger"
    staged = stage_archives(archives_df, listing_df.filter(is_candidate), warehouse)
    unreadable_df = find_unreadable_archives(staged)
    skipped_df = listing_df.filter(f"NOT ({is_candidate})").selectExpr(
        *SOURCE_MONTH_KEY,
        "archive_id",
        "IF(yyyymm IS NULL, 'stray', 'superseded') AS problem",
    )
    run_in_parallel(
        warehouse.spark,
        lambda: target.settle(
            listing_df.filter(is_candidate).join(unreadable_df, "archive_id", "anti"),
            staged.accepted,
        ),
        lambda: report_skipped_months(warehouse, unreadable_df.union(skipped_df)),
    )


def apply_feed_archives(archives_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite a feed's stops in ``stops_live`` if this batch has a newer archive with at least one valid stop.

    Each feed's latest archive is read first. Older candidates are read only if it has no valid stops.
    """
    target = _PriorityUpsertTable(
        warehouse, LIVE_STOPS, ["feed_id"], FEED_PRIORITY_COLUMNS
    )
    listing_df = target.mark_challengers(
        parse_feed_archive_names(archives_df).filter("gtfs_snapshot_date IS NOT NULL")
    )
    candidates_df = listing_df.filter("is_challenger")

    def stage_stops(selected_df: DataFrame) -> DataFrame:
        blocks = unpack_members(
            archives_df,
            selected_df.select("archive_id", *FEED_SNAPSHOT_KEY),
            (STOPS_MEMBER,),
        )
        return run_in_parallel(
            warehouse.spark,
            lambda: stage_member(blocks, STOPS_MEMBER, warehouse).accepted,
            lambda: report_members(blocks, (STOPS_MEMBER,), warehouse),
        )[0]

    latest_df = select_preferred_archives(
        candidates_df, ["feed_id"], FEED_PRIORITY_COLUMNS
    )
    stops_df = stage_stops(latest_df)
    unmatched_df = candidates_df.join(
        stops_df.select("feed_id").distinct(), "feed_id", "anti"
    )
    if (
        fallback_archives := materialize_with_stats(
            unmatched_df.join(latest_df, "archive_id", "anti")
        )
    ).count:
        stops_df = stops_df.unionByName(stage_stops(fallback_archives.rows))
    target.settle(
        candidates_df.join(
            stops_df.select("archive_id").distinct(), "archive_id", "semi"
        ),
        stops_df,
    )


def follow_trip_archives(archives_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update ``trips_live`` from a stream of landed trip archives and return the table."""
    process_available_batches(
        archives_df,
        warehouse,
        LIVE_TRIPS.name,
        lambda df, _: apply_trip_archives(df, warehouse),
    )
    return warehouse.table(LIVE_TRIPS).read()


def follow_feed_archives(archives_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update ``stops_live`` from a stream of landed feed archives and return the table."""
    process_available_batches(
        archives_df,
        warehouse,
        LIVE_STOPS.name,
        lambda df, _: apply_feed_archives(df, warehouse),
    )
    return warehouse.table(LIVE_STOPS).read()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip archive stream and return the resulting trips, each with its source archive ID."""
    return follow_trip_archives(
        stream_table(spark, data_dir, "trip_archives"), Warehouse.scratch(spark)
    )


def stream_feed_current_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed archive stream and return each feed's current stops, ignoring stale or invalid snapshots."""
    return follow_feed_archives(
        stream_table(spark, data_dir, "feed_archives"), Warehouse.scratch(spark)
    )
