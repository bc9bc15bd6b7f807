"""Ingest unpacked trip CSV files, delivered as a table of files with their headers and a table of raw records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.branches import run_in_parallel
from spokehouse.operators.checkpoints import materialize_with_stats
from spokehouse.operators.harmonize import (
    map_fields_to_columns,
    classify_trips,
    parse_headers,
)
from spokehouse.operators.history import get_latest_loads, read_current_trips
from spokehouse.operators.joins import lookup_join
from spokehouse.schemas import (
    SOURCE_MONTH_KEY,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    TRIP_ROWS,
    TRIPS,
)
from spokehouse.sinks.load_log import LoadRun
from spokehouse.sinks.staging import LoadResult, StagedLoad, load_rows, stage
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.archives import with_overflow_chunks
from spokehouse.sources.tables import read_table

RECORD_KEY = ["file_id", "record_no"]
RIDE_KEY = ["source_id", "ride_id"]

MERGED_TRIPS = TRIP_ROWS.variant("trips_merged", action="string")
TRIPS_WITHOUT_ID = TRIP_ROWS.variant(
    "trips_without_ride_id", file_id="bigint", record_no="bigint"
)

logger = logging.getLogger(__name__)


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the tables of unpacked files and their records."""
    return read_table(spark, data_dir, "trip_files"), read_table(
        spark, data_dir, "trip_records"
    )


def file_layouts(files: DataFrame) -> DataFrame:
    """Return the metadata and CSV layout needed to parse each file's records."""
    mapped = map_fields_to_columns(parse_headers(files), TRIP_FIELDS)
    return mapped.select(
        "file_id", "source_id", "yyyymm", "landed_at", "separator", "width", "positions"
    )


def with_layouts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Drop empty lines and join each record to its file's layout, which is null for unknown files."""
    has_overflow = (
        F.isnotnull("overflow") if "overflow" in records.columns else F.lit(False)
    )
    return lookup_join(
        records.filter((F.col("record_text") != "") | has_overflow),
        file_layouts(files),
        ["file_id"],
        "left",
    )


def stage_files(
    files: DataFrame, records: DataFrame, warehouse: Warehouse
) -> StagedLoad:
    """Deduplicate and normalize the records, then stage the trips and rejected records, partitioned by month.

    If there is an ``overflow`` column, overflow chunks of oversized malformed records are rejected as ``continued``.
    """
    classified = classify_trips(with_layouts(files, records.distinct()))
    lineage_columns = [*RECORD_KEY, "landed_at"]
    if "overflow" in records.columns:
        classified = with_overflow_chunks(classified)
        lineage_columns = [*lineage_columns, "piece_no"]
    return stage(classified, TRIP_ROWS, warehouse, lineage_columns, clustered=False)


def append_files(
    files: DataFrame, records: DataFrame, warehouse: Warehouse
) -> LoadResult:
    """Append the files to the trip table and log the loads.

    The files add to a month rather than supersede it, so their trips inherit the ``loaded_at`` of its latest load.
    """
    staged = stage_files(files, records, warehouse)
    table = warehouse.table(TRIPS)
    run = LoadRun.start(warehouse)
    months = materialize_with_stats(
        staged.accepted.select(*SOURCE_MONTH_KEY).distinct(),
        names="collect_set(yyyymm)",
    )
    latest_loads = get_latest_loads(
        table.read().filter(F.col("yyyymm").isin(months.metrics["names"]))
    )
    result = load_rows(
        run.stamp(lookup_join(staged.accepted, latest_loads, SOURCE_MONTH_KEY, "left")),
        table,
    )
    run.log(
        TRIPS,
        months.rows.selectExpr("*", "NULL AS archive_id", "NULL AS problem"),
        staged.folder,
    )
    return result


def upsert_rides(
    target: DataFrame, incoming: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Upsert staged corrections into ``target`` by source and ride ID, and write the result to ``trips_merged``.

    The last delivered row for a ride replaces all its existing rows, across all months. Incoming rows without a ride
    ID cannot be matched and go to a separate table. Later merges rewrite only the month partitions that changed.
    Returns the ``updated`` and ``inserted`` counts.
    """
    with_ride_id = incoming.filter("ride_id IS NOT NULL")
    incoming_keys = materialize_with_stats(with_ride_id.select(*RIDE_KEY).distinct())
    matched_keys = materialize_with_stats(
        lookup_join(target.select(*RIDE_KEY), incoming_keys, RIDE_KEY, "semi")
        .distinct()
        .withColumn("action", F.lit("updated"))
    )
    value_columns_sql = ", ".join(
        column for column in [*TRIP_COLUMNS, "yyyymm"] if column not in RIDE_KEY
    )
    latest_records = (
        with_ride_id.groupBy(*RIDE_KEY)
        .agg(
            F.expr(
                f"max_by(struct({value_columns_sql}), struct(landed_at, file_id, record_no)) AS trip"
            )
        )
        .select(*RIDE_KEY, "trip.*")
    )
    upserts = latest_records.join(matched_keys.rows, RIDE_KEY, "left").fillna(
        {"action": "inserted"}
    )
    unchanged = lookup_join(
        target.select(*TRIP_ROWS.columns), incoming_keys, RIDE_KEY, "anti"
    ).withColumn("action", F.lit("kept"))
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table(MERGED_TRIPS).sync(unchanged.unionByName(upserts)),
        lambda: warehouse.table(TRIPS_WITHOUT_ID).sync(
            incoming.filter("ride_id IS NULL")
        ),
    )
    counts = {
        "updated": matched_keys.count,
        "inserted": incoming_keys.count - matched_keys.count,
    }
    logger.info("rides merged: %s", counts)
    return counts


def trips_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the unpacked files and return the valid trips, read back from their month partitions."""
    staged = stage_files(*read_deliveries(spark, data_dir), Warehouse.scratch(spark))
    return staged.accepted.select(*RECORD_KEY, *TRIP_ROWS.columns)


def trips_ride_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all corrections and additions into the current trips and return each trip with its merge ``action``."""
    warehouse = Warehouse.scratch(spark)
    staged = stage_files(*read_deliveries(spark, data_dir), warehouse)
    upsert_rides(read_current_trips(spark, data_dir), staged.accepted, warehouse)
    return warehouse.table(MERGED_TRIPS).read()
