"""Find feed snapshots that still need to be fetched or loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.plans.archives import choose_feed_archives
from spokehouse.plans.months import RUN_DATE
from spokehouse.schemas import FEED_SNAPSHOT_KEY
from spokehouse.sources.tables import read_table

# Start of the weekly feed fetch schedule used by the built-in queries.
FIRST_FETCH_DATE = date(2024, 12, 2)


def find_feed_backlog(
    archives: DataFrame, stops: DataFrame, routes: DataFrame, since: date, until: date
) -> DataFrame:
    """Find snapshots that landed, or were expected weekly from ``since`` to ``until``, but are not fully loaded.

    The ``reason`` is ``partly_loaded`` if only the stops or only the routes are loaded. If neither is loaded, it is
    ``never_loaded``, or ``not_landed`` if there is no archive to load.
    """
    if since > until:
        raise ValueError(f"the first fetch on {since} lies after {until}")
    loaded_snapshots = (
        stops.selectExpr(*FEED_SNAPSHOT_KEY, "true AS is_stop")
        .union(routes.selectExpr(*FEED_SNAPSHOT_KEY, "false"))
        .groupBy(*FEED_SNAPSHOT_KEY)
        .agg(
            F.expr("bool_or(is_stop) AS has_stops"),
            F.expr("bool_or(NOT is_stop) AS has_routes"),
        )
    )
    feeds = (
        archives.select("feed_id").union(loaded_snapshots.select("feed_id")).distinct()
    )
    expected_snapshots = feeds.selectExpr(
        "*", f"explode(sequence(DATE '{since}', DATE '{until}', INTERVAL 7 DAYS))"
    )
    backlog = (
        expected_snapshots.toDF(*FEED_SNAPSHOT_KEY)
        .join(choose_feed_archives(archives), FEED_SNAPSHOT_KEY, "full")
        .join(loaded_snapshots, FEED_SNAPSHOT_KEY, "left")
        .fillna(False)
        .filter("NOT (has_stops AND has_routes)")
    )
    return backlog.selectExpr(
        *FEED_SNAPSHOT_KEY,
        """CASE WHEN has_stops OR has_routes THEN 'partly_loaded'
                WHEN archive_id IS NULL THEN 'not_landed'
                ELSE 'never_loaded' END AS reason""",
        "archive_id",
        "has_stops",
        "has_routes",
    )


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly feed snapshots that never landed, and those that landed but are not fully loaded."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("feed_archives", "stop_history", "route_history")
    )
    return find_feed_backlog(*tables, since=FIRST_FETCH_DATE, until=RUN_DATE)
