"""A distributed ``lag`` over sorted groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.checkpoints import checkpoint_rows


def with_previous_row(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add a ``previous`` struct with the ``order_cols`` of the preceding row in the group, or null for the first row.

    ``order_cols`` must be unique within a group. A plain ``lag`` would sort an entire group in one task, so large
    groups are range-partitioned instead. Only the first row of each partition needs a value from outside it: the
    last row of the preceding partition.
    """
    sort_key = F.struct(*order_cols)
    partitioned_df = checkpoint_rows(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "stretch", F.spark_partition_id()
        )
    )
    boundaries = partitioned_df.groupBy(*group_cols, "stretch").agg(
        F.max(sort_key).alias("last")
    )
    previous_boundaries = boundaries.withColumn(
        "last", F.lag("last").over(Window.partitionBy(*group_cols).orderBy("stretch"))
    )
    partition_lag = F.lag(sort_key).over(
        Window.partitionBy(*group_cols, "stretch").orderBy(*order_cols)
    )
    joined = partitioned_df.join(previous_boundaries, [*group_cols, "stretch"])
    return joined.select(
        *df.columns, F.coalesce(partition_lag, "last").alias("previous")
    )
