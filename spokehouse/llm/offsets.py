"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_offsets(
    df: DataFrame, group_col: str, bucket_col: str, order_cols: list[str], size_col: str
) -> DataFrame:
    """Add ``offset``, the sum of ``size_col`` over the preceding rows of the same group.

    Rows are ordered by ``bucket_col``, then ``order_cols``. A plain window would sort an entire group in one task.
    Here each bucket is sorted separately and only the bucket totals are combined. The group and bucket columns must
    not contain nulls.
    """

    def sum_preceding(partition_cols: list[str], sort_cols: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(size_col).over(window) - F.col(size_col)

    totals_df = df.groupBy(group_col, bucket_col).agg(F.sum(size_col).alias(size_col))
    starts_df = totals_df.select(
        group_col,
        bucket_col,
        sum_preceding([group_col], [bucket_col]).alias("stretch_start"),
    )
    offsets_df = df.withColumn(
        "offset", sum_preceding([group_col, bucket_col], order_cols)
    ).join(starts_df, [group_col, bucket_col])
    return offsets_df.withColumn(
        "offset", F.col("stretch_start") + F.col("offset")
    ).drop("stretch_start")
