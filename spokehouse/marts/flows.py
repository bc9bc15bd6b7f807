"""Bike flows between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.trips import (
    duration_s,
    has_valid_duration,
    explode_trip_sides,
)
from spokehouse.operators.checkpoints import checkpoint_rows
from spokehouse.operators.graphs import page_rank
from spokehouse.operators.history import read_current_trips
from spokehouse.sinks.warehouse import Warehouse

FLOWS_TABLE = "station_daily_flows"


def daily_flows(trips: DataFrame) -> DataFrame:
    """Aggregate departures and arrivals per station and day, then compute running net flow over the daily rows."""
    daily_counts = (
        trips.select(explode_trip_sides("station_id", "time"))
        .filter("station_id IS NOT NULL AND time IS NOT NULL")
        .groupBy("station_id", F.to_date("time").alias("day"))
        .agg(
            F.expr("count_if(side = 'start') AS departures"),
            F.expr("count_if(side = 'end') AS arrivals"),
        )
        .selectExpr("*", "arrivals - departures AS net_flow")
    )
    return daily_counts.withColumn(
        "running_net",
        F.sum("net_flow").over(Window.partitionBy("station_id").orderBy("day")),
    )


def daily_required_capacity(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to serve each day without rebalancing.

    Inventory is tracked per event, and simultaneous events are netted. ``emptiest_at`` and ``fullest_at`` are the
    earliest timestamps of minimum and maximum inventory. The running sum is computed in two stages, within each minute
    and then across minutes, so no window partition holds a full day of events for a busy station.
    """
    day_keys = ["station_id", "day"]
    minute_keys = ["station_id", "day", "minute"]
    deltas = (
        trips.select(explode_trip_sides("station_id", "time"))
        .filter("station_id IS NOT NULL AND time IS NOT NULL")
        .groupBy("station_id", "time")
        .agg(F.expr("sum(IF(side = 'end', 1, -1)) AS step"))
        .selectExpr(
            "*", "date(time) AS day", "hour(time) * 60 + minute(time) AS minute"
        )
    )
    minute_stats = (
        deltas.withColumn(
            "rise", F.sum("step").over(Window.partitionBy(*minute_keys).orderBy("time"))
        )
        .groupBy(*minute_keys)
        .agg(
            F.sum("step").alias("step"),
            F.expr("min(struct(rise, time)) AS lowest"),
            F.expr("min(struct(-rise AS fall, time)) AS highest"),
        )
        .withColumn(
            "before",
            F.sum("step").over(Window.partitionBy(*day_keys).orderBy("minute"))
            - F.col("step"),
        )
    )
    daily_stats = minute_stats.groupBy(*day_keys).agg(
        F.expr("min(struct(before + lowest.rise AS stock, lowest.time)) AS lowest"),
        F.expr("min(struct(highest.fall - before AS room, highest.time)) AS highest"),
    )
    return daily_stats.selectExpr(
        *day_keys,
        "greatest(-lowest.stock, 0) AS bikes_needed",
        "greatest(-highest.room, 0) AS free_docks_needed",
        "IF(lowest.stock < 0, lowest.time, NULL) AS emptiest_at",
        "IF(highest.room < 0, highest.time, NULL) AS fullest_at",
    )


def top_destinations(trips: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each start station's ``top_k`` destinations, with their share of its trips and their mean duration.

    Totals are aggregated separately so the window stays a plain top-k, which Spark limits in each task before the
    shuffle. This avoids sending all of a hub station's destinations to one partition.
    """
    pair_stats = checkpoint_rows(
        trips.filter("start_station_id IS NOT NULL AND end_station_id IS NOT NULL")
        .groupBy("start_station_id", "end_station_id")
        .agg(
            F.count("*").alias("trips"),
            (F.avg(F.when(has_valid_duration(), duration_s())) / 60).alias(
                "mean_minutes"
            ),
        )
    )
    rank_window = Window.partitionBy("start_station_id").orderBy(
        F.desc("trips"), "end_station_id"
    )
    top_pairs = pair_stats.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {top_k}"
    )
    totals = pair_stats.groupBy("start_station_id").agg(
        F.sum("trips").alias("all_trips")
    )
    return top_pairs.join(totals, "start_station_id").selectExpr(
        "start_station_id",
        "rank",
        "end_station_id",
        "trips",
        "trips / all_trips AS share",
        "mean_minutes",
    )


def compute_station_pagerank(trips: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute station PageRank weighted by trip count, excluding self-loops."""
    edges = (
        trips.filter("start_station_id <> end_station_id")
        .groupBy(
            F.col("start_station_id").alias("origin"),
            F.col("end_station_id").alias("node"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).selectExpr(
        "node AS station_id",
        "score",
        "weight_in AS trips_in",
        "weight_out AS trips_out",
    )


def station_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return departures, arrivals and net flow per station and day."""
    return Warehouse.scratch(spark).publish(
        FLOWS_TABLE, daily_flows(read_current_trips(spark, data_dir))
    )


def station_capacity_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes and free docks each station needed to serve each day without rebalancing."""
    return daily_required_capacity(read_current_trips(spark, data_dir))


def station_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common destinations for each station."""
    return top_destinations(read_current_trips(spark, data_dir))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank to show where bikes tend to accumulate."""
    return compute_station_pagerank(read_current_trips(spark, data_dir))
