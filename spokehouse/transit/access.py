"""Proximity of bike stations and trips to transit stops and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.geo import is_usable
from spokehouse.functions.trips import explode_trip_sides
from spokehouse.marts.stations import locate_stations
from spokehouse.operators.branches import run_in_parallel
from spokehouse.operators.checkpoints import checkpoint_rows, materialize_with_stats
from spokehouse.operators.history import read_current_trips
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.proximity import (
    MAY_HOLD_NEAREST,
    NONE_FOUND_YET,
    Search,
    straddles_sql,
)
from spokehouse.sources.tables import read_table
from spokehouse.transit.network import read_timetable, served_stops
from spokehouse.transit.snapshots import (
    latest_snapshots,
    located_stops,
    present_stops,
    with_calendar,
)

LINK_RADIUS_M = 150
WALK_RADIUS_M = 400
SEARCH_RADIUS_M = 1000

_PROBE_COLUMNS = ["lat", "lng"]
_TARGET_COLUMNS = ["target_lat", "target_lng"]


def link_stations_to_stops(stations: DataFrame, stops: DataFrame) -> DataFrame:
    """For each station with coordinates, find the nearest stop within 1 km and count the stops within 400 m."""
    station_positions = checkpoint_rows(
        stations.filter("lat IS NOT NULL").select("station_id", *_PROBE_COLUMNS)
    )
    stop_positions = (
        located_stops(stops.filter("coalesce(location_type, 0) = 0"))
        .groupBy(*_TARGET_COLUMNS)
        .agg(
            F.min(F.struct("feed_id", "stop_id", "stop_name")).alias("stop"),
            F.count("*").alias("stops"),
        )
    )
    search = Search(
        SEARCH_RADIUS_M,
        open_if=f"{MAY_HOLD_NEAREST} OR {straddles_sql(WALK_RADIUS_M)}",
        summed=("stops",),
    )
    nearby_stop_stats = (
        search.pairs(
            station_positions.select(*_PROBE_COLUMNS).distinct(), stop_positions
        )
        .groupBy(*_PROBE_COLUMNS)
        .agg(
            F.min(F.struct("distance_m", "stop")).alias("nearest"),
            F.expr(f"sum(IF(distance_m <= {WALK_RADIUS_M}, stops, 0)) AS walkable"),
        )
    )
    return lookup_join(
        station_positions, nearby_stop_stats, _PROBE_COLUMNS, "left"
    ).selectExpr(
        "station_id",
        "nearest.stop.*",
        "nearest.distance_m",
        "coalesce(walkable, 0) AS stops_within_400m",
    )


def count_linked_trips(
    trips: DataFrame, stop_history: DataFrame, radius_m: float = LINK_RADIUS_M
) -> DataFrame:
    """Count the trips per month that start, end, or do both near a stop in a snapshot valid on the trip date.

    The spatial search runs once per distinct position and yields the periods in which it had a stop nearby; trips
    are then joined to those periods. Periods run between snapshot dates, so the calendar bounds their number.
    """
    dated_trips = trips.filter("start_time IS NOT NULL")
    positions = (
        dated_trips.select(explode_trip_sides(*_PROBE_COLUMNS))
        .filter(is_usable("lat", "lng"))
        .select(*_PROBE_COLUMNS)
        .distinct()
    )
    nearby = Search(radius_m, open_if=NONE_FOUND_YET, per=("period",)).pairs(
        positions, _build_validity_periods(stop_history)
    )
    period_lookup = materialize_with_stats(
        nearby.groupBy(*_PROBE_COLUMNS).agg(F.collect_set("period").alias("periods"))
    )
    flagged = dated_trips.selectExpr(
        "yyyymm",
        "date(start_time) AS day",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
    )
    is_near_sql = "exists(periods, period -> period.since <= day AND (period.until IS NULL OR day < period.until))"
    for side in ("start", "end"):
        keyed_trips = flagged.withColumnsRenamed(
            {f"{side}_lat": "lat", f"{side}_lng": "lng"}
        )
        joined = lookup_join(keyed_trips, period_lookup, _PROBE_COLUMNS, "left")
        flagged = joined.selectExpr("*", f"{is_near_sql} AS {side}_is_near").drop(
            "lat", "lng", "periods"
        )
    return flagged.groupBy("yyyymm").agg(
        F.count("*").alias("trips"),
        F.count_if("start_is_near").alias("starts_near"),
        F.count_if("end_is_near").alias("ends_near"),
        F.expr("count_if(start_is_near AND end_is_near) AS both_near"),
    )


def _build_validity_periods(stop_history: DataFrame) -> DataFrame:
    """Return each stop position with every contiguous ``period`` (``since``, ``until``) in which a feed listed it."""
    # A period starts on a date missing from the position's next_dates, and ends on a next date missing from its dates.
    return (
        located_stops(
            with_calendar(stop_history).filter("coalesce(location_type, 0) IN (0, 1)")
        )
        .groupBy("feed_id", *_TARGET_COLUMNS)
        .agg(
            F.collect_set("gtfs_snapshot_date").alias("dates"),
            F.collect_set("next_date").alias("next_dates"),
        )
        .withColumn("since", F.expr("sort_array(array_except(dates, next_dates))"))
        .withColumn("until", F.expr("sort_array(array_except(next_dates, dates))"))
        .selectExpr(*_TARGET_COLUMNS, "explode(arrays_zip(since, until)) AS period")
        .distinct()
    )


def measure_catchments(
    routes: DataFrame, route_stops: DataFrame, stops: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count each route's stops with coordinates, the bike stations within 400 m of them, and those stations' departures."""
    route_key = ("feed_id", "route_id")
    positions = located_stops(stops).select("feed_id", "stop_id", *_TARGET_COLUMNS)

    def count_stops_by_position() -> DataFrame:
        located = lookup_join(route_stops, positions, ["feed_id", "stop_id"])
        return checkpoint_rows(
            located.groupBy(*route_key, *_TARGET_COLUMNS).agg(
                F.count("*").alias("stops")
            )
        )

    def count_stations_by_position() -> DataFrame:
        grouped = stations.filter("lat IS NOT NULL").groupBy(*_PROBE_COLUMNS)
        return checkpoint_rows(
            grouped.agg(
                F.count("*").alias("stations"), F.sum("departures").alias("departures")
            )
        )

    stop_counts, station_counts = run_in_parallel(
        routes.sparkSession, count_stops_by_position, count_stations_by_position
    )
    nearby = Search(WALK_RADIUS_M, open_if=NONE_FOUND_YET, per=route_key).pairs(
        station_counts, stop_counts.drop("stops")
    )
    catchment_stations = nearby.select(*route_key, *station_counts.columns).distinct()
    metrics = ["stops", "stations", "departures"]
    totals = (
        catchment_stations.unionByName(stop_counts, allowMissingColumns=True)
        .groupBy(*route_key)
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )
    distinct_routes = (
        routes.filter("route_id IS NOT NULL").select(*route_key).distinct()
    )
    return distinct_routes.join(totals, list(route_key), "left").fillna(0, metrics)


def station_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike station's nearest current transit stop and the number of stops within walking distance."""
    stations = locate_stations(read_current_trips(spark, data_dir))
    return link_stations_to_stops(
        stations, present_stops(read_table(spark, data_dir, "stop_history"))
    )


def transit_linked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first- and last-mile bike trips: those that start or end within 150 m of a stop that existed that day."""
    return count_linked_trips(
        read_current_trips(spark, data_dir), read_table(spark, data_dir, "stop_history")
    )


def route_bike_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bike stations and departures within walking distance of each current transit route."""
    routes, route_stops, stops, stations = run_in_parallel(
        spark,
        lambda: latest_snapshots(read_table(spark, data_dir, "route_history")),
        lambda: served_stops(*read_timetable(spark, data_dir)),
        lambda: present_stops(read_table(spark, data_dir, "stop_history")),
        lambda: locate_stations(read_current_trips(spark, data_dir)),
    )
    return measure_catchments(routes, route_stops, stops, stations)
