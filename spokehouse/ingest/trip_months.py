"""Load months into an existing trips table by append, backfill or reload."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.ingest.trip_archives import TripLoad, with_stored_row_count
from spokehouse.operators.checkpoints import checkpoint_rows
from spokehouse.plans.archives import (
    filter_archives_by_months,
    choose_trip_archives,
    resolve_archives,
)
from spokehouse.plans.months import (
    FIRST_PUBLISHED_MONTH,
    RUN_DATE,
    RunSettings,
    build_source_months,
)
from spokehouse.schemas import SOURCE_MONTH_KEY, TRIP_ROWS, TRIPS
from spokehouse.sinks.staging import LoadResult
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.tables import read_table


def append_months(
    archives_df: DataFrame, warehouse: Warehouse, months: list[str]
) -> LoadResult:
    """Append the given months to the trips table, even if they are already loaded."""
    return _stage_months(archives_df, warehouse, months).append()


def backfill_months(
    archives_df: DataFrame, warehouse: Warehouse, settings: RunSettings
) -> DataFrame:
    """Append each source's planned months that are missing from the table. Idempotent.

    Returns the missing months with their ``archive_id`` and a ``status`` of ``loaded``, ``no_archive``,
    ``broken`` or ``no_csv``.
    """
    planned_df = filter_archives_by_months(archives_df, settings.months)
    existing_df = warehouse.table(TRIPS).read().select(*SOURCE_MONTH_KEY).distinct()
    missing_df = checkpoint_rows(
        build_source_months(
            archives_df.select("source_id").union(existing_df.select("source_id")),
            settings.months,
        )
        .join(existing_df, SOURCE_MONTH_KEY, "anti")
        .join(choose_trip_archives(planned_df), SOURCE_MONTH_KEY, "left")
        .select(*SOURCE_MONTH_KEY, "archive_id")
    )
    load = TripLoad.stage(
        planned_df, missing_df.filter("archive_id IS NOT NULL"), warehouse
    )
    status_df = missing_df.join(
        load.problems.drop("archive_id"), SOURCE_MONTH_KEY, "left"
    ).selectExpr(
        *SOURCE_MONTH_KEY,
        "archive_id",
        "IF(archive_id IS NULL, 'no_archive', coalesce(problem, 'loaded')) AS status",
    )
    problems_df = status_df.filter("status <> 'loaded'").withColumnRenamed(
        "status", "problem"
    )
    replace(load, problems=problems_df).append()
    return status_df


def reload_months(
    archives_df: DataFrame, warehouse: Warehouse, months: list[str] | None = None
) -> None:
    """Overwrite each source-month with the trips from its selected archive. Idempotent.

    Existing rows are preserved for months whose archive is corrupt or contains no trips.
    """
    _stage_months(archives_df, warehouse, months).replace_months()


def _stage_months(
    archives_df: DataFrame, warehouse: Warehouse, months: list[str] | None
) -> TripLoad:
    """Stage the given months (all landed months if None), reporting source-months with no archive as problems."""
    planned_df = filter_archives_by_months(archives_df, months)
    load = TripLoad.stage(planned_df, choose_trip_archives(planned_df), warehouse)
    if months is None:
        return load
    missing_df = resolve_archives(archives_df, months).filter("status = 'missing'")
    return replace(
        load,
        problems=load.problems.union(
            missing_df.select(*SOURCE_MONTH_KEY, "archive_id", "status")
        ),
    )


def _warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.table(TRIPS).append(read_table(spark, data_dir, "trip_history"))
    return warehouse


def trips_weekly_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly append on the trip history and return row and duplicate ride counts per source and month."""
    warehouse = _warehouse_with_history(spark, data_dir)
    table = warehouse.table(TRIPS)
    before_df = checkpoint_rows(table.read().groupBy(*SOURCE_MONTH_KEY).count())
    append_months(
        read_table(spark, data_dir, "trip_archives"),
        warehouse,
        RunSettings(RUN_DATE).months,
    )
    ride_counts_df = (
        table.read()
        .groupBy(*SOURCE_MONTH_KEY, "ride_id")
        .agg(F.count("*").alias("copies"))
    )
    after_df = ride_counts_df.groupBy(*SOURCE_MONTH_KEY).agg(
        F.sum("copies").alias("rows_after"),
        F.expr("count_if(ride_id IS NOT NULL AND copies > 1) AS repeated_rides"),
    )
    return after_df.join(before_df, SOURCE_MONTH_KEY, "left").selectExpr(
        *SOURCE_MONTH_KEY,
        "coalesce(count, 0) AS rows_before",
        "rows_after - coalesce(count, 0) AS rows_added",
        "rows_after",
        "repeated_rides",
    )


def trips_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all published months missing from the trip history and return the status and rows added for each."""
    warehouse = _warehouse_with_history(spark, data_dir)
    settings = RunSettings(RUN_DATE, FIRST_PUBLISHED_MONTH, max_months=None)
    status_df = backfill_months(
        read_table(spark, data_dir, "trip_archives"), warehouse, settings
    )
    return with_stored_row_count(status_df, warehouse, "rows_added")


def trips_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload every month that has a valid archive and return the resulting trip history."""
    warehouse = _warehouse_with_history(spark, data_dir)
    reload_months(read_table(spark, data_dir, "trip_archives"), warehouse)
    return warehouse.table(TRIPS).read().select(*TRIP_ROWS.columns)
