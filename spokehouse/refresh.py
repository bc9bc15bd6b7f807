"""Refresh jobs for the derived tables of a persistent warehouse.

Each job is named after its target table, reads the input tables in ``data_dir`` and is idempotent. Streaming jobs
resume from their checkpoints in the warehouse, so they read only the files added since their last run.
"""

from __future__ import annotations

from collections.abc import Callable

from spokehouse.audits import loads
from spokehouse.ingest.trip_files import read_deliveries, stage_files, upsert_rides
from spokehouse.marts.flows import FLOWS_TABLE, daily_flows
from spokehouse.marts.maintenance import (
    refresh_current_trips,
    rewrite_clustered,
    write_deduplicated_trips,
)
from spokehouse.marts.ridership import refresh_ridership, get_incremental_history
from spokehouse.operators.history import read_current_trips
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.tables import LoadedTables, read_table, stream_table
from spokehouse.streaming.rows import (
    count_station_hours,
    register_trips,
    validate_records,
)


def trips_validated(data_dir: str | LoadedTables, warehouse: Warehouse) -> None:
    """Stream new CSV records into validated trips, writing invalid records to `records_rejected`."""
    files = read_table(warehouse.spark, data_dir, "trip_files")
    validate_records(
        stream_table(warehouse.spark, data_dir, "trip_records"), files, warehouse
    )


def trip_register(data_dir: str | LoadedTables, warehouse: Warehouse) -> None:
    """Deduplicate the stream of newly appended trips, counting how many times each trip was delivered."""
    register_trips(stream_table(warehouse.spark, data_dir, "trip_history"), warehouse)


def station_hours(data_dir: str | LoadedTables, warehouse: Warehouse) -> None:
    """Aggregate the stream of newly appended trips into departure counts per station and hour."""
    count_station_hours(
        stream_table(warehouse.spark, data_dir, "trip_history"), warehouse
    )


def ridership(data_dir: str | LoadedTables, warehouse: Warehouse) -> None:
    """Recompute the ridership summary for months that have a new load."""
    history = read_table(warehouse.spark, data_dir, "trip_history")
    refresh_ridership(get_incremental_history(history, warehouse), warehouse)


def trips_clean(data_dir: str | LoadedTables, warehouse: Warehouse) -> None:
    """Rebuild the trip history without superseded loads or duplicates."""
    write_deduplicated_trips(
        read_table(warehouse.spark, data_dir, "trip_history"), warehouse
    )


def trips_clustered(data_dir: str | LoadedTables, warehouse: Warehouse) -> None:
    """Rebuild the trip history clustered by start station, and repoint its view once the row counts match."""
    rewrite_clustered(read_table(warehouse.spark, data_dir, "trip_history"), warehouse)


def trips_merged(data_dir: str | LoadedTables, warehouse: Warehouse) -> None:
    """Upsert all correction and addition files into the current trips, rewriting the affected months."""
    staged = stage_files(*read_deliveries(warehouse.spark, data_dir), warehouse)
    upsert_rides(
        read_current_trips(warehouse.spark, data_dir), staged.accepted, warehouse
    )


def trips_current(data_dir: str | LoadedTables, warehouse: Warehouse) -> None:
    """Overwrite the months of the current trips table that have a newer load."""
    refresh_current_trips(
        read_table(warehouse.spark, data_dir, "trip_history"), warehouse
    )


def station_daily_flows(data_dir: str | LoadedTables, warehouse: Warehouse) -> None:
    """Rebuild the departures and arrivals per station and day from the current trips."""
    warehouse.replace(
        FLOWS_TABLE, daily_flows(read_current_trips(warehouse.spark, data_dir))
    )


def load_report(data_dir: str | LoadedTables, warehouse: Warehouse) -> None:
    """Rebuild the report that reconciles the load log with the rows written by each load."""
    warehouse.replace("load_report", loads.load_report(warehouse.spark, data_dir))


_STREAMING_JOBS = (trips_validated, trip_register, station_hours)
_BATCH_JOBS = (
    ridership,
    trips_current,
    trips_clean,
    trips_clustered,
    trips_merged,
    station_daily_flows,
    load_report,
)
REFRESH_JOBS: dict[str, Callable[[str | LoadedTables, Warehouse], None]] = {
    job.__name__: job for job in _STREAMING_JOBS + _BATCH_JOBS
}
