"""Audits of past loads, based on the load log and the rows written to the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.operators.checkpoints import checkpoint_rows
from spokehouse.operators.history import mark_current
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.multisets import count_trip_changes
from spokehouse.operators.ordering import with_previous_row
from spokehouse.schemas import SOURCE_MONTH_KEY
from spokehouse.sources.tables import read_table

RUN_GAP_MINUTES = 30
ATTEMPTS_PER_RUN = 3


def report_loads(log_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Reconcile each trip load's row count with its logged status and report the result in ``finding``."""
    partition_counts = checkpoint_rows(
        history_df.groupBy("load_id", *SOURCE_MONTH_KEY, "loaded_at").count()
    )
    load_counts = (
        mark_current(partition_counts)
        .groupBy("load_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(is_current, count, 0)) AS current_rows"),
        )
    )
    loads = load_counts.join(
        log_df.selectExpr("load_id", "source_id", "status", "true AS is_logged"),
        "load_id",
        "full",
    )
    return loads.filter("row_count > 0 OR source_id IS NOT NULL").selectExpr(
        "load_id",
        "status",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(current_rows, 0) AS current_rows",
        """CASE WHEN is_logged IS NULL THEN 'unlogged'
                WHEN status = 'SUCCEEDED' THEN IF(row_count > 0, 'ok', 'empty')
                ELSE IF(row_count > 0, 'rows_despite_failure', 'failed_clean') END AS finding""",
    )


def compare_loads(history_df: DataFrame) -> DataFrame:
    """Diff each reload of a source and month against the previous load.

    A load with no added or removed rows is a duplicate; removed rows are trips that the source corrected or
    deleted. Loads that tie on ``loaded_at`` are treated as one. Months that were loaded once are not shuffled.
    """
    load_key = [*SOURCE_MONTH_KEY, "loaded_at"]
    reloads = with_previous_row(
        history_df.select(*load_key).distinct(), SOURCE_MONTH_KEY, ["loaded_at"]
    ).filter("previous IS NOT NULL")
    load_pairs = reloads.selectExpr(
        *SOURCE_MONTH_KEY,
        "loaded_at AS later_at",
        "previous.loaded_at AS previous_loaded_at",
    )
    load_pairs = load_pairs.selectExpr(
        "*",
        "stack(2, later_at, true, previous_loaded_at, false) AS (loaded_at, is_later)",
    )
    changes = count_trip_changes(
        lookup_join(history_df, load_pairs, load_key),
        [*SOURCE_MONTH_KEY, "later_at", "previous_loaded_at"],
    )
    return changes.withColumnRenamed("later_at", "loaded_at")


def audit_retries(log_df: DataFrame) -> DataFrame:
    """Sessionize each file's load attempts into runs, split at gaps over 30 minutes, and report each run's outcome.

    Attempts in the same half-hour bucket always belong to the same run. They are pre-aggregated, so the window
    processes at most 48 rows per file and day, regardless of the number of retries.
    """
    buckets = log_df.groupBy(
        "uri",
        F.expr("date(started_at)"),
        F.expr(f"(hour(started_at) * 60 + minute(started_at)) div {RUN_GAP_MINUTES}"),
    ).agg(
        F.min(F.struct("started_at", "load_id")).alias("first"),
        F.max("started_at").alias("last_started_at"),
        F.count("*").alias("attempts"),
        F.expr("bool_or(status <=> 'SUCCEEDED') AS succeeded"),
    )
    file_window = Window.partitionBy("uri").orderBy("last_started_at")
    is_new_run = F.expr(
        f"first.started_at - previous > INTERVAL {RUN_GAP_MINUTES} MINUTES"
    )
    runs = (
        buckets.withColumn("previous", F.lag("last_started_at").over(file_window))
        .withColumn("run", F.count_if(is_new_run).over(file_window))
        .groupBy("uri", "run")
        .agg(
            F.min("first").alias("first"),
            F.sum("attempts").alias("attempts"),
            F.bool_or("succeeded").alias("succeeded"),
        )
        .withColumn(
            "recovered",
            F.bool_or("succeeded").over(
                Window.partitionBy("uri").orderBy(F.desc("run"))
            ),
        )
    )
    return runs.selectExpr(
        "first.load_id AS first_load_id",
        "uri",
        "first.started_at AS first_started_at",
        "attempts",
        "succeeded",
        f"attempts >= {ATTEMPTS_PER_RUN} AND NOT succeeded AS exhausted",
        "NOT recovered AS needs_restart",
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per trip load and flag loads whose logged status does not match."""
    return report_loads(
        read_table(spark, data_dir, "load_log"),
        read_table(spark, data_dir, "trip_history"),
    )


def load_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips added, removed or corrected by each reload of a month, including reloads with no changes."""
    return compare_loads(read_table(spark, data_dir, "trip_history"))


def load_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise runs of load attempts and flag files that exhausted their retries or still need a restart."""
    return audit_retries(read_table(spark, data_dir, "load_log"))
