"""Ridership metrics: monthly totals, hourly demand, trip distances and peak concurrent trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.trips import (
    duration_s,
    exact_duration_s,
    has_both_positions,
    has_valid_duration,
    rider_class,
    trip_distance_m,
)
from spokehouse.operators.checkpoints import materialize_with_stats
from spokehouse.operators.history import current_trips, read_current_trips
from spokehouse.operators.medians import aggregate_with_median
from spokehouse.operators.multisets import distinct_except
from spokehouse.schemas import SOURCE_MONTH_KEY, TableSpec
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.tables import read_table

MAX_BIKE_KMH = 40

_LOAD_KEY = [*SOURCE_MONTH_KEY, "load_id", "loaded_at"]
_GROUP_TYPES = {"yyyymm": "string", "rider_class": "string", "rideable_type": "string"}
_COUNT_TYPES = {"trips": "bigint", "timed_trips": "bigint"}
RIDERSHIP = TableSpec(
    "ridership",
    {**_GROUP_TYPES, **_COUNT_TYPES, "total_minutes": "double"},
    ("yyyymm",),
)
RIDERSHIP_BY_LOAD = TableSpec(
    "ridership_by_load",
    {
        **_GROUP_TYPES,
        "source_id": "bigint",
        "load_id": "bigint",
        "loaded_at": "timestamp_ntz",
        **_COUNT_TYPES,
        "seconds": "decimal(30, 6)",
    },
    ("yyyymm",),
)


def get_incremental_history(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter the history to a superset of the loads missing from ``ridership``, using predicate pushdown."""
    new_loads = distinct_except(
        history.select(*_LOAD_KEY), warehouse.table(RIDERSHIP_BY_LOAD).read()
    )
    months, min_loaded_at = new_loads.selectExpr(
        "collect_set(yyyymm)", "string(min(loaded_at))"
    ).first()
    return history.filter(
        F.col("yyyymm").isin(months)
        & (F.col("loaded_at") >= F.lit(min_loaded_at).cast("timestamp_ntz"))
    )


def refresh_ridership(loads: DataFrame, warehouse: Warehouse) -> list[str]:
    """Incrementally refresh the monthly ``ridership`` table from complete loads, and return the refreshed months.

    Per-load aggregates are stored, so a later load for a source and month supersedes the earlier one without
    rescanning the trip table. Loads can arrive in any order, and months with no new load are unchanged. The
    per-load aggregates are written last, so the next run recovers from an interrupted refresh.
    """
    by_load_table = warehouse.table(RIDERSHIP_BY_LOAD)
    summary_table = warehouse.table(RIDERSHIP)
    incoming_aggs = (
        loads.withColumns(
            {
                "rider_class": rider_class(),
                "seconds": F.when(has_valid_duration(), exact_duration_s()),
            }
        )
        .groupBy(*_LOAD_KEY, "rider_class", "rideable_type")
        .agg(
            F.count("*").alias("trips"),
            F.count("seconds").alias("timed_trips"),
            F.sum("seconds").alias("seconds"),
        )
    )
    existing_aggs = by_load_table.read()
    new_aggs = materialize_with_stats(
        incoming_aggs.join(existing_aggs, _LOAD_KEY, "anti"),
        months="collect_set(yyyymm)",
    )
    months = sorted(new_aggs.metrics["months"])
    if not months:
        return months

    combined_aggs = new_aggs.rows.unionByName(
        existing_aggs.filter(F.col("yyyymm").isin(months))
    )
    summary_table.replace_partitions(
        current_trips(combined_aggs)
        .groupBy(*_GROUP_TYPES)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("timed_trips").alias("timed_trips"),
            F.expr("coalesce(double(sum(seconds)) / 60, 0) AS total_minutes"),
        )
    )
    by_load_table.replace_partitions(combined_aggs)
    return months


def demand_by_hour(trips: DataFrame) -> DataFrame:
    """Compute trip count, share and median duration per rider class for all 168 hours of the week."""
    trip_starts = trips.filter("start_time IS NOT NULL").select(
        rider_class().alias("rider_class"),
        F.expr("weekday(date(start_time)) * 24 + hour(start_time) AS hour_of_week"),
        F.when(has_valid_duration(), duration_s() / 60).alias("minutes"),
    )
    group_keys = ["rider_class", "hour_of_week"]
    hourly_stats = aggregate_with_median(
        trip_starts, group_keys, "minutes", "median_minutes", trips="count(*)"
    )
    weekly_profiles = hourly_stats.groupBy("rider_class").agg(
        F.sum("trips").alias("class_trips"),
        F.expr(
            "map_from_entries(collect_list(struct(hour_of_week, struct(trips, median_minutes)))) AS cells"
        ),
    )
    return weekly_profiles.selectExpr(
        "*", "explode(sequence(0, 167)) AS hour_of_week"
    ).selectExpr(
        "rider_class",
        "int(hour_of_week div 24) + 1 AS weekday",
        "hour_of_week % 24 AS hour",
        "coalesce(cells[hour_of_week].trips, 0) AS trips",
        "trips / class_trips AS share",
        "cells[hour_of_week].median_minutes AS median_minutes",
    )


def summarise_distances(trips: DataFrame) -> DataFrame:
    """Compute straight-line distance, median speed, and stationary and speed-outlier counts per month and bike type."""
    trip_metrics = (
        trips.filter(has_both_positions() & has_valid_duration())
        .withColumns({"km": trip_distance_m() / 1000, "hours": duration_s() / 3600})
        .selectExpr(
            "yyyymm",
            "rideable_type",
            "km",
            "start_lat = end_lat AND start_lng = end_lng AS is_stationary",
            "try_divide(km, hours) AS kmh",
            f"IF(is_stationary OR kmh > {MAX_BIKE_KMH}, NULL, kmh) AS riding_kmh",
        )
    )
    return aggregate_with_median(
        trip_metrics,
        ["yyyymm", "rideable_type"],
        "riding_kmh",
        "median_kmh",
        trips="count(*)",
        total_km="sum(km)",
        stationary="count_if(is_stationary)",
        too_fast=f"count_if(kmh > {MAX_BIKE_KMH})",
    )


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Compute each day's active trip count, peak number of concurrent trips, and earliest timestamp of that peak.

    Uses a sweep line over start and end events with a two-stage running sum: within each minute, then across the
    day's minutes. Trips that span midnight get an extra start event at midnight, so days are independent.
    """
    events = (
        trips.filter(has_valid_duration())
        .selectExpr(
            "start_time",
            "end_time",
            "CAST(date(end_time) AS timestamp_ntz) AS midnight",
        )
        .selectExpr("""stack(3, start_time, 1,
                        IF(start_time < midnight AND midnight < end_time, midnight, NULL), 1,
                        nullif(end_time, midnight), -1) AS (instant, step)""")
        .filter("instant IS NOT NULL")
    )
    deltas = (
        events.groupBy("instant")
        .agg(F.sum("step").alias("step"), F.expr("count_if(step > 0) AS departures"))
        .selectExpr(
            "*",
            "date(instant) AS day",
            "hour(instant) * 60 + minute(instant) AS minute",
        )
    )
    minute_stats = (
        deltas.withColumn(
            "rise",
            F.sum("step").over(Window.partitionBy("day", "minute").orderBy("instant")),
        )
        .groupBy("day", "minute")
        .agg(
            F.sum("step").alias("step"),
            F.sum("departures").alias("departures"),
            F.max("rise").alias("rise"),
            F.expr("min_by(instant, struct(-rise, instant)) AS instant"),
        )
    )
    return (
        minute_stats.withColumn(
            "out_after", F.sum("step").over(Window.partitionBy("day").orderBy("minute"))
        )
        .selectExpr("*", "out_after - step + rise AS bikes")
        .groupBy("day")
        .agg(
            F.sum("departures").alias("trips_under_way"),
            F.max("bikes").alias("peak_bikes"),
            F.expr("min_by(instant, struct(-bikes, instant)) AS peak_at"),
        )
    )


def ridership_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly ridership table from loads before 2024-12-10, then refresh it with the remaining loads."""
    history = read_table(spark, data_dir, "trip_history")
    warehouse = Warehouse.scratch(spark)
    is_before_cutoff = F.expr("loaded_at < TIMESTAMP_NTZ '2024-12-10 00:00:00'")
    refresh_ridership(history.filter(is_before_cutoff), warehouse)
    refresh_ridership(history.filter(~is_before_cutoff), warehouse)
    return warehouse.table(RIDERSHIP).read()


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member and casual rider demand by weekday and hour."""
    return demand_by_hour(read_current_trips(spark, data_dir))


def trip_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distance and speed of current trips per month and bike type."""
    return summarise_distances(read_current_trips(spark, data_dir))


def bikes_in_use_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of bikes in use at once across the network."""
    return daily_peaks(read_current_trips(spark, data_dir))
