"""Test that retrying partially completed tasks, e.g. after executor loss, does not change rows or reported counts."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame

from spokehouse.ingest.trip_archives import ingest_archives
from spokehouse.operators.checkpoints import materialize_with_stats
from spokehouse.schemas import TRIPS, TableSpec
from spokehouse.sources.tables import read_table
from tests.support import plain_queries
from tests.support.compare import assert_same_rows

NUMBERS = TableSpec("numbers", {"id": "bigint", "digit": "bigint"}, ("digit",))


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting all of its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of the executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_materialized_stats_count_only_successful_attempt(spark):
    stats = materialize_with_stats(
        fail_first_task_attempt(spark.range(0, 1000, numPartitions=2)), total="sum(id)"
    )
    assert (stats.count, stats.rows.count(), stats.metrics) == (
        1000,
        1000,
        {"total": 499_500},
    )


def test_retried_write_leaves_no_files_from_failed_attempt(spark, warehouse):
    numbers = spark.range(0, 1000, numPartitions=2).selectExpr("id", "id % 3 AS digit")
    table = warehouse.table(NUMBERS)
    assert table.append(fail_first_task_attempt(numbers), clustered=True) == 1000
    assert (
        table.replace_partitions(
            fail_first_task_attempt(numbers.filter("digit = 0")), clustered=True
        )
        == 334
    )
    assert_same_rows(table.read(), numbers)
    assert_same_rows(
        warehouse.publish("unpartitioned", fail_first_task_attempt(numbers)), numbers
    )


def test_ingest_loads_each_trip_exactly_once_when_unzip_is_retried(
    spark, odd_dir, warehouse
):
    expected = plain_queries.trips_archive_ingest(odd_dir)
    result = ingest_archives(
        fail_first_task_attempt(read_table(spark, odd_dir, "trip_archives")), warehouse
    )
    assert result.rows == len(expected)
    assert_same_rows(
        warehouse.table(TRIPS).read().drop("load_id", "loaded_at"), expected
    )
