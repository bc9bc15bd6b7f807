"""The fixed target schemas that all source files are mapped to."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A target column and the normalised header names that map to it, in priority order.

    If ``is_timetable_time`` is set, values are parsed from ``H:MM:SS`` and stored as seconds since midnight.
    """

    name: str
    type: str
    header_names: tuple[str, ...]
    is_timetable_time: bool = False


def _field(name: str, sql_type: str, *header_names: str) -> Field:
    return Field(name, sql_type, header_names or (name,))


# The header names that trip publishers have used for each field, in order of priority.
TRIP_FIELDS = (
    _field("ride_id", "string", "ride_id", "trip_id"),
    _field("rideable_type", "string", "rideable_type", "bike_type"),
    _field("start_time", "timestamp_ntz", "started_at", "start_time", "starttime"),
    _field(
        "end_time", "timestamp_ntz", "ended_at", "end_time", "stoptime", "stop_time"
    ),
    _field(
        "start_station_id",
        "string",
        "start_station_id",
        "start_station_number",
        "start_station_code",
        "start_station_id_id",
    ),
    _field("start_station_name", "string", "start_station_name", "start_station"),
    _field(
        "end_station_id",
        "string",
        "end_station_id",
        "end_station_number",
        "end_station_code",
        "end_station_id_id",
    ),
    _field("end_station_name", "string", "end_station_name", "end_station"),
    _field(
        "start_lat", "double", "start_lat", "start_latitude", "start_station_latitude"
    ),
    _field(
        "start_lng", "double", "start_lng", "start_longitude", "start_station_longitude"
    ),
    _field("end_lat", "double", "end_lat", "end_latitude", "end_station_latitude"),
    _field("end_lng", "double", "end_lng", "end_longitude", "end_station_longitude"),
    _field("member_type", "string", "member_casual", "usertype", "member_type"),
)
TRIP_COLUMNS = tuple(field.name for field in TRIP_FIELDS)

STOP_FIELDS = (
    _field("stop_id", "string"),
    _field("stop_name", "string"),
    _field("stop_lat", "double"),
    _field("stop_lon", "double"),
    _field("location_type", "int"),
    _field("parent_station", "string"),
)

ROUTE_FIELDS = (
    _field("route_id", "string"),
    _field("agency_id", "string"),
    _field("route_short_name", "string"),
    _field("route_long_name", "string"),
    _field("route_type", "int"),
)

RUN_FIELDS = (
    _field("trip_id", "string"),
    _field("route_id", "string"),
    _field("service_id", "string"),
    _field("direction_id", "int"),
)

STOP_TIME_FIELDS = (
    _field("trip_id", "string"),
    _field("stop_sequence", "int"),
    _field("stop_id", "string"),
    Field("arrival_s", "int", ("arrival_time",), is_timetable_time=True),
    Field("departure_s", "int", ("departure_time",), is_timetable_time=True),
)

# The grain at which data is published, and therefore loaded and replaced.
SOURCE_MONTH_KEY = ["source_id", "yyyymm"]
FEED_SNAPSHOT_KEY = ["feed_id", "gtfs_snapshot_date"]


@dataclass(frozen=True)
class TableSpec:
    """Name, columns (name to SQL type) and partition columns of a warehouse table."""

    name: str
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()

    def variant(self, name: str, **extra_columns: str) -> TableSpec:
        """Return a copy of this spec with the given name and extra columns, keeping the partitioning."""
        return replace(self, name=name, columns={**self.columns, **extra_columns})


def column_types(fields: tuple[Field, ...]) -> dict[str, str]:
    return {field.name: field.type for field in fields}


def _snapshot_table(name: str, fields: tuple[Field, ...]) -> TableSpec:
    columns = {
        "feed_id": "bigint",
        "gtfs_snapshot_date": "date",
        **column_types(fields),
    }
    return TableSpec(name, columns, ("gtfs_snapshot_date",))


# TRIP_ROWS describes incoming trips; TRIPS adds the load metadata stored with them in the warehouse.
TRIP_ROWS = TableSpec(
    "trips",
    {**column_types(TRIP_FIELDS), "yyyymm": "string", "source_id": "bigint"},
    ("yyyymm",),
)
TRIPS = TRIP_ROWS.variant("trips", load_id="bigint", loaded_at="timestamp_ntz")
CURRENT_TRIPS = TRIPS.variant("trips_current")
STOPS = _snapshot_table("stops", STOP_FIELDS)
ROUTES = _snapshot_table("routes", ROUTE_FIELDS)
RUNS = _snapshot_table("runs", RUN_FIELDS)
STOP_TIMES = _snapshot_table("stop_times", STOP_TIME_FIELDS)

LOAD_LOG = TableSpec(
    "load_log",
    {
        "load_id": "bigint",
        "source_id": "bigint",
        "feed_id": "bigint",
        "started_at": "timestamp_ntz",
        "uri": "string",
        "dataset": "string",
        "status": "string",
        "table_name": "string",
        "partition_value": "string",
        "archive_id": "bigint",
    },
)
