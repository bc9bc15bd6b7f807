"""Read the append-only trip table, in which the latest load of a month supersedes earlier loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup_join
from spokehouse.schemas import SOURCE_MONTH_KEY
from spokehouse.sources.tables import LoadedTables, read_table


def get_latest_loads(history: DataFrame) -> DataFrame:
    """Return the latest ``loaded_at`` for each source and month."""
    return history.groupBy(*SOURCE_MONTH_KEY).agg(F.max("loaded_at").alias("loaded_at"))


def mark_current(history: DataFrame) -> DataFrame:
    """Add an ``is_current`` flag marking rows from the latest load of their source and month.

    Finding the reloaded months scans just three columns, and the lookup table contains only those months.
    """
    reloaded_months = (
        history.groupBy(*SOURCE_MONTH_KEY)
        .agg(F.min("loaded_at").alias("earliest"), F.max("loaded_at").alias("latest"))
        .filter("earliest < latest")
        .drop("earliest")
    )
    joined = lookup_join(history, reloaded_months, SOURCE_MONTH_KEY, "left")
    return joined.selectExpr(
        *history.columns, "latest IS NULL OR loaded_at = latest AS is_current"
    )


def current_trips(history: DataFrame) -> DataFrame:
    """Return the rows from the latest load of each source and month."""
    return mark_current(history).filter("is_current").drop("is_current")


def aggregate_current_trips(history: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate current rows by source and month. Avoids a join by aggregating every load and keeping the latest."""
    load_aggregates = history.groupBy(*SOURCE_MONTH_KEY, "loaded_at").agg(
        F.struct(*aggregates).alias("totals")
    )
    latest_loads = load_aggregates.groupBy(*SOURCE_MONTH_KEY).agg(
        F.max(F.struct("loaded_at", "totals")).alias("latest")
    )
    return latest_loads.select(*SOURCE_MONTH_KEY, "latest.totals.*")


def read_current_trips(spark: SparkSession, data_dir: str | LoadedTables) -> DataFrame:
    """Read the current rows of the ``trip_history`` input table."""
    history = read_table(spark, data_dir, "trip_history")
    return (
        history
        if isinstance(data_dir, LoadedTables) and data_dir.current_only
        else current_trips(history)
    )
