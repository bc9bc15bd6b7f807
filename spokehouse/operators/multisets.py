"""Row-level table comparisons. These aggregate instead of joining, so duplicates are combined before the shuffle.

All comparisons are null-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.schemas import TRIP_COLUMNS

TRIP_CHANGE_COLUMNS = ["rows_same", "rows_added", "rows_removed", "rides_changed"]


def distinct_except(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``, comparing on the columns of ``df``."""
    flagged_df = df.selectExpr("*", "true AS is_new").union(
        existing_df.selectExpr(*df.columns, "false")
    )
    return (
        flagged_df.groupBy(*df.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def count_trip_changes(trips: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute :data:`TRIP_CHANGE_COLUMNS` per group as a multiset diff from earlier trips to ``is_later`` trips.

    ``rides_changed`` counts the ride ids that appear in both the added and the removed rows.
    """
    version_counts = trips.groupBy(*group_cols, *TRIP_COLUMNS).agg(
        F.count_if("is_later").alias("later"),
        F.expr("count_if(NOT is_later) AS earlier"),
    )
    # Unchanged trips need no grouping by ride, so partial aggregation combines them before the second shuffle.
    ride_changes = version_counts.groupBy(
        *group_cols, F.expr("IF(later = earlier, NULL, ride_id) AS ride_id")
    ).agg(
        F.expr("sum(least(later, earlier)) AS same"),
        F.expr("sum(greatest(later - earlier, 0)) AS added"),
        F.expr("sum(greatest(earlier - later, 0)) AS removed"),
    )
    return ride_changes.groupBy(*group_cols).agg(
        F.sum("same").alias("rows_same"),
        F.sum("added").alias("rows_added"),
        F.sum("removed").alias("rows_removed"),
        F.expr(
            "count_if(ride_id IS NOT NULL AND added > 0 AND removed > 0) AS rides_changed"
        ),
    )
