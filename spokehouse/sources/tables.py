"""Read input tables from ``<table>.parquet`` files or folders in a data directory, or from a warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokehouse.schemas import CURRENT_TRIPS, LOAD_LOG, ROUTES, STOPS, TRIPS, TableSpec
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.workspace import literal_path

# Maximum input per micro-batch when processing a backlog. This also limits how much is reprocessed after a failure.
BYTES_PER_BATCH = 1 << 40


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
_LANDING_COLUMNS_DDL = "file_name string, landed_at timestamp_ntz"

INPUT_SCHEMAS = {
    "trip_archives": f"archive_id bigint, source_id bigint, {_LANDING_COLUMNS_DDL}, file_bytes binary",
    "dialect_archives": f"archive_id bigint, source_id bigint, {_LANDING_COLUMNS_DDL}, file_bytes binary",
    "trip_files": f"file_id bigint, source_id bigint, yyyymm string, {_LANDING_COLUMNS_DDL}, header_line string",
    "trip_records": "file_id bigint, record_no bigint, record_text string",
    "trip_history": _to_ddl(TRIPS.columns),
    "feed_archives": f"archive_id bigint, feed_id bigint, {_LANDING_COLUMNS_DDL}, file_bytes binary",
    "stop_history": _to_ddl(STOPS.columns),
    "route_history": _to_ddl(ROUTES.columns),
    "schedule_trips": "feed_id bigint, trip_id string, route_id string, service_id string, direction_id string",
    "schedule_stop_times": (
        "feed_id bigint, trip_id string, stop_sequence string, stop_id string, "
        "arrival_time string, departure_time string"
    ),
    "schedule_calendar": (
        f"feed_id bigint, service_id string, {_to_ddl(dict.fromkeys([*WEEKDAYS, 'start_date', 'end_date'], 'string'))}"
    ),
    "schedule_calendar_dates": "feed_id bigint, service_id string, date string, exception_type string",
    "load_log": (
        "load_id bigint, source_id bigint, feed_id bigint, started_at timestamp_ntz, "
        "uri string, dataset string, status string"
    ),
}


@dataclass(frozen=True)
class LoadedTables:
    """A drop-in replacement for a data directory that reads the history tables and load log from a warehouse.

    All other tables come from ``data_dir``. With ``current_only``, trips are read from the maintained
    ``trips_current`` table, so queries do not need to filter out superseded loads.
    """

    warehouse: Warehouse
    data_dir: str | None = None
    current_only: bool = False

    def locate(self, name: str) -> TableSpec | str:
        """Resolve an input table to its warehouse table spec, falling back to the data directory."""
        trips_spec = CURRENT_TRIPS if self.current_only else TRIPS
        specs = {
            "trip_history": trips_spec,
            "stop_history": STOPS,
            "route_history": ROUTES,
            "load_log": LOAD_LOG,
        }
        if name not in specs and self.data_dir is None:
            raise ValueError(
                f"no load writes the table {name}, so it needs a data folder"
            )
        return specs.get(name, self.data_dir)


def read_table(
    spark: SparkSession, data_dir: str | LoadedTables, name: str
) -> DataFrame:
    """Read an input table with its declared schema."""
    source = data_dir.locate(name) if isinstance(data_dir, LoadedTables) else data_dir
    if isinstance(source, TableSpec):
        columns = (column.split()[0] for column in INPUT_SCHEMAS[name].split(", "))
        return data_dir.warehouse.table(source).read().select(*columns)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str | LoadedTables,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an input table as files are added to it. Rows in a rewritten file are delivered again."""
    source = data_dir.locate(name) if isinstance(data_dir, LoadedTables) else data_dir
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    if isinstance(source, TableSpec):
        data_dir.warehouse.table(source)
        return reader.parquet(
            literal_path(data_dir.warehouse.table_folder(source.name))
        )
    # The file source requires a directory unless it is given a glob; this glob also matches a single file.
    return reader.parquet(f"{literal_path(source)}/{{{name}}}.parquet")
