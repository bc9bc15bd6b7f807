"""Station names, positions and identities derived from trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import is_usable
from spokehouse.functions.trips import explode_trip_sides
from spokehouse.operators.checkpoints import checkpoint_rows
from spokehouse.operators.graphs import connected_components
from spokehouse.operators.history import read_current_trips
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.proximity import MAY_HOLD_NEAREST, Search
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.tables import read_table

DOCKLESS_RADIUS_M = 150


def locate_stations(trips: DataFrame) -> DataFrame:
    """Return one row per station ID with its position, departure and arrival counts, and active ``months``.

    Uses the most frequent valid position from the latest month that has one. Both steps use partial aggregation
    before the shuffle, so a busy station's cost scales with its distinct positions rather than its trips.
    """
    position_counts = (
        trips.select("yyyymm", explode_trip_sides("station_id", "lat", "lng"))
        .filter("station_id IS NOT NULL")
        .groupBy("station_id", "yyyymm", "lat", "lng")
        .agg(
            F.count("*").alias("sightings"),
            F.expr("count_if(side = 'start') AS departures"),
        )
    )
    sort_key = F.when(
        is_usable("lat", "lng"), F.expr("struct(yyyymm, sightings, -lat, -lng)")
    )
    stations = position_counts.groupBy("station_id").agg(
        F.max_by(F.struct("lat", "lng"), sort_key).alias("position"),
        F.sum("departures").alias("departures"),
        F.expr("sum(sightings - departures) AS arrivals"),
        F.collect_set("yyyymm").alias("months"),
    )
    return stations.select(
        "station_id", "position.*", "departures", "arrivals", "months"
    )


def name_stations(trips: DataFrame) -> DataFrame:
    """Return each named station's most frequent name from the latest month that has one."""
    name_counts = (
        trips.select("yyyymm", explode_trip_sides("station_id", "station_name"))
        .filter("station_id IS NOT NULL AND station_name IS NOT NULL")
        .groupBy("station_id", "yyyymm", "station_name")
        .count()
    )
    rank_window = Window.partitionBy("station_id").orderBy(
        F.desc("yyyymm"), F.desc("count"), "station_name"
    )
    ranked = name_counts.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter("rank = 1").select("station_id", "station_name")


def describe_stations(trips: DataFrame) -> DataFrame:
    """Return one row per station ID with its name, position, trip counts, and first and last active month."""
    stations = locate_stations(trips).join(name_stations(trips), "station_id", "left")
    return stations.selectExpr(
        "station_id",
        "station_name",
        "lat",
        "lng",
        "departures",
        "arrivals",
        "array_min(months) AS first_yyyymm",
        "array_max(months) AS last_yyyymm",
    )


def trace_names(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history, with a new version whenever a station's most frequent monthly name changes."""
    monthly_names = (
        trips.select("yyyymm", explode_trip_sides("station_id", "station_name"))
        .withColumn("station_name", F.trim("station_name"))
        .filter("station_id IS NOT NULL AND station_name <> ''")
        .groupBy("station_id", "yyyymm", "station_name")
        .count()
        .groupBy("station_id", "yyyymm")
        .agg(
            F.expr("min_by(station_name, struct(-count, station_name)) AS station_name")
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("yyyymm")
    return (
        monthly_names.withColumn(
            "previous_name", F.lag("station_name").over(station_window)
        )
        .withColumn(
            "version",
            F.expr("count_if(NOT station_name <=> previous_name)")
            .over(station_window)
            .cast("int"),
        )
        .groupBy("station_id", "version", "station_name")
        .agg(
            F.min("yyyymm").alias("first_yyyymm"),
            F.max("yyyymm").alias("last_yyyymm"),
            F.count("*").alias("months"),
        )
    )


def fill_dockless(trips: DataFrame, radius_m: float = DOCKLESS_RADIUS_M) -> DataFrame:
    """Match trip endpoints with a position but no station to that month's nearest active station in range, if any."""
    dockless = (
        trips.filter("start_station_id IS NULL OR end_station_id IS NULL")
        .select(
            "source_id",
            "yyyymm",
            "ride_id",
            explode_trip_sides("station_id", "lat", "lng"),
        )
        .filter(F.isnull("station_id") & is_usable("lat", "lng"))
        .select("source_id", "yyyymm", "ride_id", "side", "lat", "lng")
    )
    # Ties go to the minimum station ID, so keep only that ID per position and month to save distance calculations.
    candidate_stations = (
        locate_stations(trips)
        .filter("lat IS NOT NULL")
        .selectExpr(
            "station_id",
            "lat AS target_lat",
            "lng AS target_lng",
            "explode(months) AS month",
        )
        .groupBy("target_lat", "target_lng", "month")
        .agg(F.min("station_id").alias("station_id"))
        .groupBy("target_lat", "target_lng")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month, station_id))) AS station_by_month"
            )
        )
    )
    join_keys = ["yyyymm", "lat", "lng"]
    search = Search(
        radius_m,
        open_if=MAY_HOLD_NEAREST,
        eligible="map_contains_key(station_by_month, yyyymm)",
    )
    nearest = (
        search.pairs(dockless.select(*join_keys).distinct(), candidate_stations)
        .selectExpr("*", "station_by_month[yyyymm] AS station_id")
        .groupBy(*join_keys)
        .agg(F.min(F.struct("distance_m", "station_id")).alias("nearest"))
        .select(*join_keys, "nearest.station_id", "nearest.distance_m")
    )
    return lookup_join(dockless, nearest, join_keys, "left").select(
        *dockless.columns, "station_id", "distance_m"
    )


def resolve_station_identities(history: DataFrame) -> DataFrame:
    """Group station IDs into connected components by shared name, ignoring case and surrounding spaces.

    Each ID is linked only to the minimum ID with the same name, so the edge count is linear rather than quadratic.
    """
    aliases = checkpoint_rows(
        history.select(explode_trip_sides("station_id", "station_name"))
        .filter("station_id IS NOT NULL")
        .select("station_id", "station_name")
        .distinct()
        .selectExpr("station_id AS node", "lower(trim(station_name)) AS name")
    )
    valid_aliases = aliases.filter("name <> ''")
    min_ids = valid_aliases.groupBy("name").agg(F.min("node").alias("other"))
    edges = lookup_join(valid_aliases, min_ids, ["name"]).selectExpr(
        "node AS one", "other"
    )
    components = checkpoint_rows(
        connected_components(aliases.select("node").distinct(), edges)
    )
    component_sizes = components.groupBy("component").count()
    return lookup_join(components, component_sizes, ["component"]).selectExpr(
        "node AS station_id", "component AS group_id", "count AS group_size"
    )


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the station dimension table, with each station's latest name and position."""
    stations = describe_stations(read_current_trips(spark, data_dir))
    return Warehouse.scratch(spark).publish("stations", stations)


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versioned name history of each station."""
    return trace_names(read_current_trips(spark, data_dir))


def dockless_station_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dockless trip starts and ends to the nearest station within 150 m."""
    return fill_dockless(read_current_trips(spark, data_dir))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the groups of IDs that refer to the same station across schema versions and renumberings."""
    groups = resolve_station_identities(read_table(spark, data_dir, "trip_history"))
    return Warehouse.scratch(spark).publish("station_groups", groups)
