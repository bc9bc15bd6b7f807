"""Weekly ingestion of the latest complete months of trips and the run date's snapshot of every transit feed."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.literals import sql_string_array
from spokehouse.ingest.feeds import append_snapshots, reload_snapshots
from spokehouse.ingest.trip_months import append_months, reload_months
from spokehouse.operators.branches import run_in_parallel
from spokehouse.plans.months import RUN_DATE, RunSettings
from spokehouse.schemas import ROUTES, STOPS, TRIPS
from spokehouse.sinks.warehouse import Table, Warehouse
from spokehouse.sources.tables import read_table


def run_weekly(
    trip_archives_df: DataFrame,
    feed_archives_df: DataFrame,
    warehouse: Warehouse,
    settings: RunSettings,
    *,
    replace: bool = False,
) -> DataFrame:
    """Stage the planned months and the run date's snapshots as Parquet, and append them to their tables.

    With ``replace``, previously loaded data for those months and snapshots is overwritten, so reruns are idempotent.
    Missing or corrupt archives, archives without a CSV and missing feed members are recorded in ``load_problems``
    and do not affect other loads. Returns each table's post-load row count for every partition in the run.
    """
    trips, stops, routes = (warehouse.table(spec) for spec in (TRIPS, STOPS, ROUTES))
    if replace:
        load_trips = partial(
            reload_months, trip_archives_df, warehouse, settings.months
        )
        load_feeds = partial(
            reload_snapshots,
            feed_archives_df,
            warehouse,
            snapshot_date=settings.run_date,
        )
    else:
        load_trips = partial(
            append_months, trip_archives_df, warehouse, settings.months
        )
        load_feeds = partial(
            append_snapshots,
            feed_archives_df,
            warehouse,
            snapshot_date=settings.run_date,
        )
    run_in_parallel(warehouse.spark, load_trips, load_feeds)

    snapshot_dates = [settings.run_date.isoformat()]
    count_dfs = (
        _count_partition_rows(trips, settings.months),
        _count_partition_rows(stops, snapshot_dates),
        _count_partition_rows(routes, snapshot_dates),
    )
    return reduce(DataFrame.union, count_dfs)


def _count_partition_rows(table: Table, partitions: list[str]) -> DataFrame:
    zero_counts_df = table.spark.sql(
        f"SELECT explode({sql_string_array(partitions)}), 0"
    )
    df = table.read().selectExpr(
        f"string({table.spec.partition_by[0]}) AS partition_value", "1 AS weight"
    )
    return (
        df.filter(F.col("partition_value").isin(partitions))
        .union(zero_counts_df)
        .groupBy(F.lit(table.spec.name).alias("table_name"), "partition_value")
        .agg(F.sum("weight").alias("row_count"))
    )


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly load into an empty warehouse with default settings and return the row counts."""
    trip_archives_df = read_table(spark, data_dir, "trip_archives")
    feed_archives_df = read_table(spark, data_dir, "feed_archives")
    return run_weekly(
        trip_archives_df,
        feed_archives_df,
        Warehouse.scratch(spark),
        RunSettings(RUN_DATE),
    )
