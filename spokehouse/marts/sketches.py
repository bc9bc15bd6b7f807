"""Approximate aggregates using fixed-size sketches. Trips are scanned once and only the sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.trips import duration_s, rider_class
from spokehouse.operators.history import read_current_trips
from spokehouse.schemas import TableSpec
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.tables import read_table

MONTH_SKETCHES = TableSpec(
    "month_sketches",
    {"yyyymm": "string", "row_count": "bigint", "rides": "binary", "pairs": "binary"},
)

# 2^15 HyperLogLog registers give a standard error of 0.6 percent.
_LOG2_REGISTERS = 15
# Bounds the relative rank error of quantiles at 1/2000.
_QUANTILE_ACCURACY = 2000
# Pre-merge frequent-items sketches in this many groups, so no single task merges the sketches from every partition.
_MERGE_GROUPS = 256


def add_month_sketches(trips: DataFrame, warehouse: Warehouse) -> None:
    """Build monthly HyperLogLog sketches from one or more loads and append them to ``month_sketches``."""

    def build_hll_sql(first_col: str, second_col: str) -> str:
        key = f"IF({first_col} IS NULL OR {second_col} IS NULL, NULL, xxhash64({first_col}, {second_col}))"
        return f"hll_sketch_agg({key}, {_LOG2_REGISTERS})"

    sketches = trips.groupBy("yyyymm").agg(
        F.count("*").alias("row_count"),
        F.expr(f"{build_hll_sql('source_id', 'ride_id')} AS rides"),
        F.expr(f"{build_hll_sql('start_station_id', 'end_station_id')} AS pairs"),
    )
    warehouse.table(MONTH_SKETCHES).append(sketches, clustered=True)


def estimate_distincts(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct rides and station pairs per month and overall (null month), using only the stored sketches."""
    sketches = warehouse.table(MONTH_SKETCHES).read()
    agg_exprs = [F.expr("coalesce(sum(row_count), 0) AS row_count")]
    for sketch_col in ("rides", "pairs"):
        merged = F.hll_union_agg(sketch_col, allowDifferentLgConfigK=True)
        # An unmerged sketch's estimate depends on update order. A self-union makes it depend only on the registers.
        agg_exprs.append(
            F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(
                f"distinct_{sketch_col}"
            )
        )
    return (
        sketches.groupBy("yyyymm")
        .agg(*agg_exprs)
        .unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
    )


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive trip durations per month and rider class."""
    duration_stats = (
        trips.filter("end_time > start_time")
        .withColumns({"rider_class": rider_class(), "seconds": duration_s()})
        .groupBy("yyyymm", "rider_class")
        .agg(
            F.count("*").alias("trips"),
            F.expr(
                f"approx_percentile(seconds, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
    )
    return duration_stats.selectExpr(
        "yyyymm",
        "rider_class",
        "trips",
        "quantiles[0] AS p50_s",
        "quantiles[1] AS p90_s",
        "quantiles[2] AS p99_s",
    )


def frequent_pairs(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all station pairs with at least ``min_share`` of the trips, and none with less than half that share.

    A frequent-items sketch with capacity M has a count error of at most 3.5 N / M, regardless of row order. M is
    chosen to keep the error below a fifth of ``min_share``, and the filter threshold is midway between the two bounds.
    """
    max_items_tracked = math.ceil(3.5 / (min_share / 5))
    # Length-prefix the start ID so the key can be split unambiguously, whatever characters the IDs contain.
    pair_key = "concat(length(start_station_id), ':', start_station_id, end_station_id)"
    merged_sketch = (
        trips.filter("start_station_id IS NOT NULL AND end_station_id IS NOT NULL")
        .selectExpr(
            f"{pair_key} AS pair",
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("trips"),
            F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked}) AS sketch"),
        )
        # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("trips").alias("total_trips"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    return (
        merged_sketch.selectExpr(
            "total_trips",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
        )
        .filter(f"count >= {0.75 * min_share}d * total_trips")
        .withColumn("start_length", F.expr("int(substring_index(item, ':', 1))"))
        .withColumn("ids", F.expr("substr(item, instr(item, ':') + 1)"))
        .selectExpr(
            "left(ids, start_length) AS start_station_id",
            "substr(ids, start_length + 1) AS end_station_id",
            "count AS estimated_trips",
            "total_trips",
        )
    )


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides and station pairs in the full trip history, per month and overall."""
    warehouse = Warehouse.scratch(spark)
    add_month_sketches(read_table(spark, data_dir, "trip_history"), warehouse)
    return estimate_distincts(warehouse)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of trip duration per month and rider class."""
    return duration_quantiles(read_current_trips(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent station pairs without counting every pair."""
    return frequent_pairs(read_current_trips(spark, data_dir))
