"""Row-level streaming jobs that count each record or trip exactly once.

A duplicate may arrive months after the original, so no watermark could ever expire a key, and a state store would
grow into a second copy of the data. These streams are stateless and deduplicate using their output tables: stored
rows carry the id of the batch that wrote them, and a batch only adds to the output of earlier batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.trips import hour_start
from spokehouse.ingest.trip_files import RECORD_KEY, with_layouts
from spokehouse.operators.branches import run_in_parallel
from spokehouse.operators.checkpoints import materialize_with_stats
from spokehouse.operators.harmonize import classify_trips
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.multisets import distinct_except
from spokehouse.schemas import SOURCE_MONTH_KEY, TRIP_ROWS, TableSpec
from spokehouse.sinks.warehouse import Table, Warehouse
from spokehouse.sources.tables import read_table, stream_table
from spokehouse.streaming.deltas import RunningTotals
from spokehouse.streaming.runner import process_available_batches

_RECORD_TYPES = {"file_id": "bigint", "record_no": "bigint", "batch_id": "bigint"}
VALIDATED_TRIPS = TableSpec(
    "trips_validated", {**TRIP_ROWS.columns, **_RECORD_TYPES}, ("yyyymm", "batch_id")
)
REJECTED_RECORDS = TableSpec(
    "records_rejected",
    {
        "source_id": "bigint",
        "yyyymm": "string",
        "outcome": "string",
        "record_text": "string",
        **_RECORD_TYPES,
    },
    ("batch_id",),
)

# Identifies a trip within its source when it has no ride id.
_FALLBACK_DEDUP_KEY = ["start_time", "end_time", "start_station_id", "end_station_id"]
_DEDUP_KEY = ["source_id", "ride_id", *_FALLBACK_DEDUP_KEY]
_DELIVERY_TYPES = {
    "deliveries": "bigint",
    "first_loaded_at": "timestamp_ntz",
    "last_loaded_at": "timestamp_ntz",
}
TRIP_REGISTER = RunningTotals(
    TableSpec(
        "trip_register",
        {**{name: TRIP_ROWS.columns[name] for name in _DEDUP_KEY}, **_DELIVERY_TYPES},
    ),
    {"deliveries": "sum", "first_loaded_at": "min", "last_loaded_at": "max"},
)

_DEPARTURE_KEY = ["source_id", "ride_id", "start_station_id", "start_time"]
DEPARTURES = TableSpec(
    "departures",
    {
        **{name: TRIP_ROWS.columns[name] for name in _DEPARTURE_KEY},
        "month": "date",
        "batch_id": "bigint",
    },
    ("month", "batch_id"),
)
STATION_HOURS = RunningTotals(
    TableSpec(
        "station_hours",
        {
            "start_station_id": "string",
            "hour_start": "timestamp_ntz",
            "departures": "bigint",
        },
    ),
    {"departures": "sum"},
)


def route_records(
    files: DataFrame, warehouse: Warehouse, records: DataFrame, batch_id: int
) -> None:
    """Write records not seen in earlier batches to this batch's partitions, which a retry overwrites."""
    trips = warehouse.table(VALIDATED_TRIPS)
    rejects = warehouse.table(REJECTED_RECORDS)
    classified = classify_trips(with_layouts(files, records.distinct())).selectExpr(
        *TRIP_ROWS.columns,
        *RECORD_KEY,
        "outcome",
        "IF(outcome = 'loaded', NULL, record_text) AS record_text",
    )
    incoming = materialize_with_stats(
        classified, as_parquet=True, months="collect_set(yyyymm)"
    )
    month_filter = F.col("yyyymm").isin(incoming.metrics["months"]) | F.isnull("yyyymm")
    prior_trips, prior_rejects = (
        _read_earlier_batches(table, batch_id, month_filter)
        for table in (trips, rejects)
    )
    existing_keys = prior_trips.select(*RECORD_KEY).union(
        prior_rejects.select(*RECORD_KEY)
    )
    duplicate_keys = incoming.rows.select(*RECORD_KEY).join(
        existing_keys, RECORD_KEY, "semi"
    )
    new_records = lookup_join(
        incoming.rows, duplicate_keys, RECORD_KEY, "anti"
    ).withColumn("batch_id", F.lit(batch_id))
    run_in_parallel(
        warehouse.spark,
        lambda: trips.replace_partitions(new_records.filter("outcome = 'loaded'")),
        lambda: rejects.replace_partitions(new_records.filter("outcome <> 'loaded'")),
    )


def register_deliveries(warehouse: Warehouse, trips: DataFrame, batch_id: int) -> None:
    """Add a batch's deliveries to the trip register, at a cost that does not depend on the register's size."""
    fallback_key = (
        F.expr(f"IF(ride_id IS NULL, {name}, NULL) AS {name}")
        for name in _FALLBACK_DEDUP_KEY
    )
    delivery_stats = trips.groupBy("source_id", "ride_id", *fallback_key).agg(
        F.count("*").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    TRIP_REGISTER.add(warehouse, delivery_stats, batch_id)


def count_departures(
    warehouse: Warehouse, departures: DataFrame, batch_id: int
) -> None:
    """Store departures not seen in earlier batches, and add only those to the hourly counts.

    Existing departures are pruned to the batch's months on read, and to its (source, day) pairs before the shuffle.
    """
    table = warehouse.table(DEPARTURES)
    incoming = departures.selectExpr(
        *_DEPARTURE_KEY, "trunc(date(start_time), 'month') AS month"
    )
    source_days = incoming.selectExpr(
        "source_id", "month", "date(start_time) AS day"
    ).distinct()
    affected = materialize_with_stats(source_days, months="collect_set(month)")
    existing = _read_earlier_batches(
        table, batch_id, F.col("month").isin(affected.metrics["months"])
    )
    candidates = lookup_join(
        existing.withColumn("day", F.to_date("start_time")),
        affected,
        source_days.columns,
        "semi",
    )
    table.replace_partitions(
        distinct_except(incoming, candidates).withColumn("batch_id", F.lit(batch_id))
    )
    new_departures = table.read().filter(F.col("batch_id") == batch_id)
    by_station_hour = new_departures.groupBy(
        "start_station_id", hour_start("start_time").alias("hour_start")
    )
    STATION_HOURS.add(
        warehouse, by_station_hour.agg(F.count("*").alias("departures")), batch_id
    )


def _read_earlier_batches(
    table: Table, batch_id: int, month_filter: Column
) -> DataFrame:
    return table.read().filter(month_filter & (F.col("batch_id") < batch_id))


def validate_records(
    records: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Route each streamed record exactly once to the trip table or to quarantine, and return counts by outcome."""
    process_available_batches(
        records,
        warehouse,
        VALIDATED_TRIPS.name,
        partial(route_records, files, warehouse),
    )
    loaded = (
        warehouse.table(VALIDATED_TRIPS)
        .read()
        .selectExpr(*SOURCE_MONTH_KEY, "'loaded' AS outcome")
    )
    rejected = warehouse.table(REJECTED_RECORDS).read().select(*loaded.columns)
    return (
        loaded.union(rejected)
        .groupBy(*loaded.columns)
        .agg(F.count("*").alias("records"))
    )


def register_trips(trip_stream: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate an append-only trip stream and return the register: one row per trip with its delivery stats."""
    trips = trip_stream.select(*_DEDUP_KEY, "loaded_at")
    process_available_batches(
        trips,
        warehouse,
        TRIP_REGISTER.spec.name,
        partial(register_deliveries, warehouse),
    )
    return TRIP_REGISTER.read(warehouse)


def count_station_hours(trip_stream: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update and return the distinct departure counts per station and hour from an append-only trip stream."""
    departures = trip_stream.filter(
        "start_time IS NOT NULL AND start_station_id IS NOT NULL"
    ).select(*_DEPARTURE_KEY)
    process_available_batches(
        departures,
        warehouse,
        STATION_HOURS.spec.name,
        partial(count_departures, warehouse),
    )
    return STATION_HOURS.read(warehouse)


def stream_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream of CSV records and return record counts per source, month and outcome."""
    records = stream_table(spark, data_dir, "trip_records")
    return validate_records(
        records, read_table(spark, data_dir, "trip_files"), Warehouse.scratch(spark)
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip from the append-only trip stream, in which whole months are redelivered."""
    return register_trips(
        stream_table(spark, data_dir, "trip_history"), Warehouse.scratch(spark)
    )


def stream_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly departures per station from the trip stream, including late data and ignoring duplicates."""
    return count_station_hours(
        stream_table(spark, data_dir, "trip_history"), Warehouse.scratch(spark)
    )
