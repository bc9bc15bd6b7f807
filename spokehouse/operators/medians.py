"""Exact medians for groups of any size, computed in two scans.

Spark's ``median`` collects an entire group in one task. This module uses histograms to narrow each group to a
small set of candidates around the median, and sorts only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.checkpoints import (
    Materialized,
    materialize_with_stats,
    materialize_as_parquet,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.settings import MEDIAN_SORT_ROWS

# The value range is unknown for the first histogram, so it uses logarithmic bins, each about 3% wider than the last.
_COARSE_BIN = "signum(value) * floor(32 * log1p(abs(value))) AS bin"
_FINE_BIN = "floor((value - low) / (high - low) * 4096) AS bin"

# A group's middle values have the ranks lower_rank and upper_rank among its `candidates` values in [low, high].
_RANGE_COLUMNS = ["low", "high", "lower_rank", "upper_rank", "candidates"]


def aggregate_with_median(
    df: DataFrame, group_cols: list[str], value_col: str, output_col: str, **totals: str
) -> DataFrame:
    """Compute each group's exact median as ``output_col``, along with the SQL counts and sums in ``totals``.

    ``value_col`` must contain finite doubles. Null values are ignored and null keys form groups. For an even
    count, the median is the mean of the two middle values.
    """
    keyed_df = df.withColumns(
        {"group_key": F.struct(*group_cols), "value": F.col(value_col)}
    )
    coarse_histogram = (
        keyed_df.groupBy(*group_cols, F.expr(_COARSE_BIN))
        .agg(
            *_bin_aggregates(),
            *(F.expr(f"{sql} AS {name}") for name, sql in totals.items()),
        )
        .withColumn("group_key", F.struct(*group_cols))
        .withColumn("group_size", F.sum("size").over(Window.partitionBy("group_key")))
        .selectExpr(
            "*",
            "(group_size + 1) div 2 AS lower_rank",
            "group_size div 2 + 1 AS upper_rank",
        )
    )
    group_totals = ranges = _materialize_ranges(
        _narrow_median_ranges(coarse_histogram, *totals)
    )
    candidates = _filter_median_candidates(keyed_df, ranges)
    while ranges.metrics["most_candidates"] > MEDIAN_SORT_ROWS.value(df.sparkSession):
        candidates = materialize_as_parquet(candidates)
        fine_histogram = candidates.groupBy(
            "group_key", "lower_rank", "upper_rank", F.expr(_FINE_BIN)
        ).agg(*_bin_aggregates())
        converged_ranges = ranges.rows.filter("low = high").select(
            "group_key", *_RANGE_COLUMNS
        )
        ranges = _materialize_ranges(
            _narrow_median_ranges(fine_histogram).union(converged_ranges)
        )
        candidates = _filter_median_candidates(candidates, ranges)

    medians = (
        candidates.groupBy("group_key", "lower_rank", "upper_rank")
        .agg(F.expr("sort_array(collect_list(value)) AS sorted"))
        .selectExpr(
            "group_key",
            f"(sorted[lower_rank - 1] + sorted[upper_rank - 1]) / 2 AS {output_col}",
        )
        .union(ranges.rows.filter("low = high").select("group_key", "low"))
    )
    return group_totals.rows.join(medians, "group_key", "left").select(
        "group_key.*", *totals, output_col
    )


def _bin_aggregates() -> list[Column]:
    return [
        F.count("value").alias("size"),
        F.min("value").alias("bin_low"),
        F.max("value").alias("bin_high"),
    ]


def _materialize_ranges(ranges: DataFrame) -> Materialized:
    return materialize_with_stats(
        ranges, most_candidates="coalesce(max(IF(low < high, candidates, 0)), 0)"
    )


def _filter_median_candidates(values: DataFrame, ranges: Materialized) -> DataFrame:
    """Return the remaining median candidates for groups whose range has not converged."""
    joined = lookup_join(values.select("group_key", "value"), ranges, ["group_key"])
    return joined.filter("low < high AND value BETWEEN low AND high").select(
        "group_key", "value", *_RANGE_COLUMNS
    )


def _narrow_median_ranges(histogram: DataFrame, *total_cols: str) -> DataFrame:
    """Narrow each group's range to the bin containing its middle values.

    If the middle values fall in two bins, they are those bins' inner bounds, so the range converges to their mean.
    """
    cumulative_bins = histogram.withColumn(
        "reached", F.sum("size").over(Window.partitionBy("group_key").orderBy("bin"))
    )
    flagged_bins = cumulative_bins.selectExpr(
        "*",
        "reached - size AS below",
        "IF(reached >= lower_rank AND below < upper_rank, struct(bin_low, bin_high, size, below), NULL) AS middle",
    )
    is_single_bin = "count(middle.bin_low) = 1"
    midpoint = "(min(middle.bin_high) + max(middle.bin_low)) / 2"
    return flagged_bins.groupBy("group_key").agg(
        F.expr(f"IF({is_single_bin}, min(middle.bin_low), {midpoint}) AS low"),
        F.expr(f"IF({is_single_bin}, max(middle.bin_high), {midpoint}) AS high"),
        F.expr("max(lower_rank - middle.below) AS lower_rank"),
        F.expr("max(upper_rank - middle.below) AS upper_rank"),
        F.sum("middle.size").alias("candidates"),
        *(F.sum(name).alias(name) for name in total_cols),
    )
