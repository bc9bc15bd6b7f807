"""Size thresholds for choosing an execution strategy. They are session settings and never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting and its default."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup that is broadcast instead of shuffled.
BROADCAST_BYTES = IntSetting("spark.spokehouse.join.broadcastBytes", 64 << 20)

# Maximum number of archive ids to broadcast to avoid shuffling archive contents.
BROADCAST_ARCHIVE_IDS = IntSetting(
    "spark.spokehouse.join.broadcastArchiveIds", 8_000_000
)

# Number of joined rows above which a join key is salted across several tasks.
JOIN_ROWS_PER_TASK = IntSetting("spark.spokehouse.join.rowsPerTask", 2_000_000)

# Maximum number of values per group to sort in one task when computing a median.
MEDIAN_SORT_ROWS = IntSetting("spark.spokehouse.median.sortRows", 200_000)

# Maximum number of positions per tile for a brute-force distance search.
DENSE_POSITION_THRESHOLD = IntSetting("spark.spokehouse.search.crowdPositions", 64)

# Number of stop times at which a batch of feeds is full, so that a journey search can still broadcast its timetable.
JOURNEY_BATCH_STOP_TIMES = IntSetting("spark.spokehouse.journeys.batchCalls", 450_000)
