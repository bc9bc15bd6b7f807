"""Weekly loads and their downstream analytics in a single warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.audits.loads import load_report
from spokehouse.ingest.weekly import run_weekly
from spokehouse.marts.flows import FLOWS_TABLE, daily_flows
from spokehouse.operators.history import read_current_trips
from spokehouse.plans.months import RUN_DATE, RunSettings
from spokehouse.schemas import LOAD_LOG, TRIPS
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.tables import LoadedTables, read_table

RUN_TIME = time(3)


def replay_weeks(
    trip_archives: DataFrame,
    feed_archives: DataFrame,
    warehouse: Warehouse,
    run_dates: Sequence[date],
) -> DataFrame:
    """Run the weekly load on the archives landed as of each run date, refreshing station flows after each run.

    Returns every trip load from these runs, joined to the final load report and to the flow totals (``station_days``
    and ``departures``) after its run. A month appended by two runs is counted only once in the flows.
    """
    spark = warehouse.spark
    loaded_tables = LoadedTables(warehouse)
    flow_totals = {}
    for run_date in run_dates:
        landed_archives = (
            archives.filter(F.to_date("landed_at") <= run_date)
            for archives in (trip_archives, feed_archives)
        )
        run_weekly(
            *landed_archives,
            warehouse.at(datetime.combine(run_date, RUN_TIME)),
            RunSettings(run_date),
        )
        flows = warehouse.publish(
            FLOWS_TABLE, daily_flows(read_current_trips(spark, loaded_tables))
        )
        flow_totals[run_date] = flows.selectExpr(
            "count(*)", "coalesce(sum(departures), 0)"
        ).first()

    trip_load_log = (
        warehouse.table(LOAD_LOG).read().filter(F.col("table_name") == TRIPS.name)
    )
    loads = trip_load_log.selectExpr(
        "date(started_at) AS run_date",
        "source_id",
        "partition_value AS yyyymm",
        "archive_id",
        "load_id",
    ).filter(F.col("run_date").isin(*run_dates))
    totals_sql = ", ".join(
        f"DATE '{run_date}', array({station_days}L, {departures}L)"
        for run_date, (station_days, departures) in flow_totals.items()
    )
    return loads.join(load_report(spark, loaded_tables), "load_id").selectExpr(
        *loads.columns,
        "status",
        "row_count",
        "current_rows",
        "finding",
        f"map({totals_sql})[run_date][0] AS station_days",
        f"map({totals_sql})[run_date][1] AS departures",
    )


def weekly_warehouse_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two weekly runs into one warehouse and return the trip loads with their load report and flow totals."""
    archives = (
        read_table(spark, data_dir, table)
        for table in ("trip_archives", "feed_archives")
    )
    return replay_weeks(
        *archives, Warehouse.scratch(spark), [date(2024, 12, 9), RUN_DATE]
    )
