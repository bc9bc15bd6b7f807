"""Validation of loaded transit feeds. Both audits return one row per violated rule, with its violation count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.casts import strict_cast, parse_timetable_seconds
from spokehouse.functions.geo import is_usable
from spokehouse.operators.branches import run_in_parallel
from spokehouse.operators.joins import lookup_join
from spokehouse.schemas import FEED_SNAPSHOT_KEY
from spokehouse.sources.tables import read_table
from spokehouse.transit.network import RUN_KEY, read_timetable
from spokehouse.transit.snapshots import latest_snapshots


def validate_feeds(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the distinct stop or route rows that violate each rule, per snapshot."""
    requires_name_and_position = F.expr("coalesce(location_type, 0) IN (0, 1, 2)")
    stop_rules = {
        "missing_name": requires_name_and_position & F.isnull("stop_name"),
        "bad_position": requires_name_and_position & ~is_usable("stop_lat", "stop_lon"),
        "missing_parent": F.expr(
            "location_type IN (2, 3, 4) AND parent_station IS NULL"
        ),
    }
    route_rules = {
        "missing_route_name": F.expr(
            "route_short_name IS NULL AND route_long_name IS NULL"
        )
    }
    return _count_violations(stops, "stop_id", "parent_station", stop_rules).union(
        _count_violations(routes, "route_id", "NULL", route_rules)
    )


def _count_violations(
    df: DataFrame, id_column: str, parent_id_sql: str, row_rules: dict[str, Column]
) -> DataFrame:
    """Count row-level rule violations, null ids, duplicate ids and unknown parents per snapshot.

    Each row is grouped under both its own id and its parent's id to avoid a self-join.
    """
    id_references = (
        df.distinct()
        .withColumns(row_rules)
        .selectExpr(
            "*", f"stack(2, {id_column}, true, {parent_id_sql}, false) AS (id, is_own)"
        )
        .filter("is_own OR id IS NOT NULL")
    )
    counts_by_id = id_references.groupBy(*FEED_SNAPSHOT_KEY, "id").agg(
        F.count_if("is_own").alias("owners"),
        F.expr("count_if(NOT is_own) AS children"),
        *(F.expr(f"count_if(is_own AND {rule}) AS {rule}") for rule in row_rules),
    )
    count_exprs = {
        f"null_{id_column}": "IF(id IS NULL, owners, 0)",
        f"duplicate_{id_column}": "IF(id IS NOT NULL AND owners > 1, owners, 0)",
        "unknown_parent": "IF(owners = 0, children, 0)",
        **{rule: rule for rule in row_rules},
    }
    totals = counts_by_id.groupBy(*FEED_SNAPSHOT_KEY).agg(
        *(F.expr(f"sum({sql}) AS {rule}") for rule, sql in count_exprs.items())
    )
    return totals.unpivot(
        FEED_SNAPSHOT_KEY, list(count_exprs), "rule", "violations"
    ).filter("violations > 0")


def validate_timetables(
    trips: DataFrame, stop_times: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count the distinct stop times or trips that violate each rule, per feed. Null foreign keys never match."""
    arrival = parse_timetable_seconds("arrival_time")
    departure = parse_timetable_seconds("departure_time")
    stop_time_rules = {
        "unknown_trip": F.isnull("trip_id_is_known"),
        "unknown_stop": F.isnull("stop_id_is_known"),
        "garbled_arrival": F.isnotnull("arrival_time") & arrival.isNull(),
        "garbled_departure": F.isnotnull("departure_time") & departure.isNull(),
        "leaves_before_arriving": departure < arrival,
        "goes_back_in_time": F.coalesce(arrival, departure) < F.col("left_previous"),
    }
    trip_rules = {
        "unknown_route": F.isnull("route_id_is_known"),
        "trip_without_calls": F.isnull("trip_id_is_known"),
    }
    flagged_stop_times, flagged_trips = run_in_parallel(
        trips.sparkSession,
        lambda: _flag_known_ids(
            _flag_time_reversals(stop_times), trip_id=trips, stop_id=stops
        ),
        lambda: _flag_known_ids(trips, route_id=routes, trip_id=stop_times),
    )
    return _count_violations_per_feed(flagged_stop_times, stop_time_rules).union(
        _count_violations_per_feed(flagged_trips, trip_rules)
    )


def _flag_time_reversals(stop_times: DataFrame) -> DataFrame:
    """Add ``left_previous``, the departure from the trip's previous timed stop, where the arrival precedes it."""
    arrival = parse_timetable_seconds("arrival_time")
    departure = parse_timetable_seconds("departure_time")
    sequenced = stop_times.withColumn("sequence", strict_cast("stop_sequence", "int"))
    time_bounds = sequenced.groupBy(*RUN_KEY, "sequence").agg(
        F.min(F.coalesce(arrival, departure)).alias("reached"),
        F.max(F.coalesce(departure, arrival)).alias("left"),
    )
    previous_departure = F.lag("left").over(
        Window.partitionBy(*RUN_KEY).orderBy("sequence")
    )
    reversals = (
        time_bounds.dropna()
        .withColumn("left_previous", previous_departure)
        .filter("reached < left_previous")
    )
    return lookup_join(
        sequenced, reversals.drop("reached", "left"), [*RUN_KEY, "sequence"], "left"
    )


def _flag_known_ids(df: DataFrame, **reference_tables: DataFrame) -> DataFrame:
    """Add ``<id>_is_known`` for each id column: true if its reference table has the id in the same feed, else null."""
    for id_column, table in reference_tables.items():
        join_key = ["feed_id", id_column]
        known_ids = (
            table.select(*join_key)
            .distinct()
            .withColumn(f"{id_column}_is_known", F.lit(True))
        )
        df = lookup_join(df, known_ids, join_key, "left")
    return df


def _count_violations_per_feed(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count the distinct rows that violate each rule, per feed.

    Violations are rare, so rows are filtered before deduplication and valid rows are never shuffled.
    """
    invalid_rows = df.withColumns(rules).filter(" OR ".join(rules)).distinct()
    totals = invalid_rows.groupBy("feed_id").agg(
        *(F.count_if(rule).alias(rule) for rule in rules)
    )
    return totals.unpivot("feed_id", list(rules), "rule", "violations").filter(
        "violations > 0"
    )


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loaded feed snapshot for missing or duplicate ids, invalid coordinates and broken parent links."""
    return validate_feeds(
        read_table(spark, data_dir, "stop_history"),
        read_table(spark, data_dir, "route_history"),
    )


def timetable_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check timetables for invalid times, unknown trips, and stops or routes missing from the latest snapshot."""
    stops, routes = (
        latest_snapshots(read_table(spark, data_dir, name))
        for name in ("stop_history", "route_history")
    )
    return validate_timetables(*read_timetable(spark, data_dir), stops, routes)
