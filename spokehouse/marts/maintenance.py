"""Maintenance of the append-only trip table: deduplication and clustering for faster reads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.checkpoints import materialize_with_stats
from spokehouse.operators.history import aggregate_current_trips, mark_current
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.multisets import distinct_except
from spokehouse.schemas import CURRENT_TRIPS, SOURCE_MONTH_KEY, TRIP_ROWS, TRIPS
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.tables import read_table
from spokehouse.workspace import unique_id

CLEAN_TRIPS = TRIP_ROWS.variant("trips_clean", copies="bigint")
CLUSTERED_VIEW = "trips_clustered"
CLUSTER_ORDER = ["yyyymm", "start_station_id", "start_time"]

logger = logging.getLogger(__name__)


def deduplicate_trips(history: DataFrame) -> DataFrame:
    """Return the distinct trips in each month's latest load, with their count across all loads as ``copies``."""
    return (
        mark_current(history)
        .groupBy(*TRIP_ROWS.columns)
        .agg(F.count("*").alias("copies"), F.bool_or("is_current").alias("is_current"))
        .filter("is_current")
        .drop("is_current")
    )


def write_deduplicated_trips(
    history: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Write ``trips_clean`` without superseded loads or duplicates, and return the removed row count per month."""
    table = warehouse.table(CLEAN_TRIPS)
    table.replace_all(deduplicate_trips(history))
    removed_counts = _count_removed_rows(history, table.read())
    logger.info("%s rows removed by month: %s", table.name, removed_counts)
    return removed_counts


def refresh_current_trips(history: DataFrame, warehouse: Warehouse) -> int:
    """Refresh ``trips_current`` with the latest load per source month, and return the number of months replaced.

    A month is fully read and rewritten only if its latest load's timestamp or row count differs from the stored one.
    """
    table = warehouse.table(CURRENT_TRIPS)
    source_stats, target_stats = (
        aggregate_current_trips(
            df, F.max("loaded_at").alias("latest_at"), F.count("*").alias("trips")
        )
        for df in (history, table.read())
    )
    stale = materialize_with_stats(
        distinct_except(source_stats, target_stats), months="collect_set(yyyymm)"
    )
    changed_history = lookup_join(
        history.filter(F.col("yyyymm").isin(stale.metrics["months"])),
        stale,
        SOURCE_MONTH_KEY,
    )
    table.replace_slices(
        changed_history.filter("loaded_at <=> latest_at"),
        stale.rows.select(*SOURCE_MONTH_KEY),
    )
    return stale.count


def rewrite_clustered(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rewrite all rows clustered by month, start station and start time, and publish them as ``trips_clustered``.

    Each file covers a narrow range of stations, so a station filter skips most files. Rows are written to a new
    table, and the view is repointed to it only after the row counts match for every month.
    """
    versioned_spec = TRIPS.variant(f"{CLUSTERED_VIEW}_{unique_id()}")
    table = warehouse.table(versioned_spec)
    # Use the input partition ID as the last range key so rows with the same station and time can span several tasks.
    repartitioned = history.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*CLUSTER_ORDER, "origin")
    table.append(repartitioned.sortWithinPartitions(*CLUSTER_ORDER), clustered=True)
    mismatches = {
        month: diff
        for month, diff in _count_removed_rows(history, table.read()).items()
        if diff
    }
    if mismatches:
        raise RuntimeError(
            f"{table.name} was not published; rows lost by month: {mismatches}"
        )
    view = f"{warehouse.dataset}.{CLUSTERED_VIEW}"
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(table.spec.columns)} FROM {table.name}"
    )
    return warehouse.spark.table(view)


def _count_removed_rows(before: DataFrame, after: DataFrame) -> dict[str, int]:
    deltas = before.selectExpr("yyyymm", "1 AS sign").union(
        after.selectExpr("yyyymm", "-1")
    )
    return dict(deltas.groupBy("yyyymm").sum("sign").collect())


def trips_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trip table without the duplicates caused by repeated appends and retries."""
    warehouse = Warehouse.scratch(spark)
    write_deduplicated_trips(read_table(spark, data_dir, "trip_history"), warehouse)
    return warehouse.table(CLEAN_TRIPS).read()


def trips_clustered_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the trip history, then return its row count, load count and time range per month and start station."""
    clustered = rewrite_clustered(
        read_table(spark, data_dir, "trip_history"), Warehouse.scratch(spark)
    )
    return clustered.groupBy("yyyymm", "start_station_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("load_id").alias("loads"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
