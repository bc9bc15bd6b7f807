"""Data quality checks on loaded trips, covering issues that basic ingest validation does not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.trips import has_both_positions, rider_class
from spokehouse.operators.checkpoints import checkpoint_rows
from spokehouse.operators.history import aggregate_current_trips, read_current_trips
from spokehouse.operators.joins import lookup_join
from spokehouse.schemas import SOURCE_MONTH_KEY, TRIP_COLUMNS
from spokehouse.sources.tables import read_table

# Maximum factor by which a month's trip count may be above or below the expected count.
VOLUME_TOLERANCE = 1.7
# With fewer peer sources than this, the outlier could just as well be one of the peers.
_MIN_PEERS = 3
# Month offsets for a source's own baseline: nearby months and the same month in adjacent years.
_PEER_MONTH_OFFSETS = (-12, -2, -1, 1, 2, 12)
_MONTH_NO = r"""IF(yyyymm RLIKE r'\A(19|20)\d\d(0[1-9]|1[0-2])\z',
                   try_cast(left(yyyymm, 4) AS int) * 12 + try_cast(right(yyyymm, 2) AS int) - 1, NULL)"""


def count_trip_defects(history_df: DataFrame) -> DataFrame:
    """Count the current trips with each kind of missing or implausible value, per source and month."""
    defect_conditions = {
        "no_ride_id": F.expr("ride_id IS NULL"),
        "no_time": F.expr("start_time IS NULL OR end_time IS NULL"),
        "no_station": F.expr("start_station_id IS NULL OR end_station_id IS NULL"),
        "not_positive": F.expr("end_time <= start_time"),
        "over_24h": F.expr("end_time - start_time > INTERVAL 24 HOURS"),
        "outside_month": F.expr(
            "lpad(year(start_time) * 100 + month(start_time), 6, '0') <> yyyymm"
        ),
        "bad_position": ~has_both_positions(),
        "unknown_rider": rider_class() == "unknown",
    }
    return aggregate_current_trips(
        history_df,
        F.count("*").alias("trips"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )


def check_volumes(
    history_df: DataFrame, tolerance: float = VOLUME_TOLERANCE
) -> DataFrame:
    """Classify monthly trip counts against ``expected`` as ``low``, ``high``, ``missing`` or ``usual``, per source.

    A truncated or duplicated delivery passes every row-level check and is only caught here. The expected count is the
    source's monthly median, scaled by a seasonal factor from the other sources. With no peer sources it falls back to
    the source's own comparable months; with only one or two, that baseline must confirm the deviation. A month with
    no trips between a source's first and last months is ``missing``.
    """
    monthly_counts = aggregate_current_trips(
        history_df, F.count("*").alias("trips")
    ).withColumn("month_no", F.expr(_MONTH_NO))
    source_stats = monthly_counts.groupBy("source_id").agg(
        F.median("trips").alias("typical"),
        F.collect_list(F.struct("yyyymm", "trips", "month_no")).alias("loaded"),
        F.expr(
            "map_from_entries(collect_list(nvl2(month_no, struct(month_no, trips), NULL))) AS by_month"
        ),
        F.expr(
            "array_except(sequence(min(month_no), max(month_no)), collect_list(month_no)) AS gaps"
        ),
    )
    missing_months_sql = "transform(gaps, no -> (string(no div 12 * 100 + no % 12 + 1) AS yyyymm, 0L AS trips, no AS month_no))"
    peer_month_counts_sql = ", ".join(
        f"try_element_at(by_month, month_no + {offset})"
        for offset in _PEER_MONTH_OFFSETS
    )
    baselines = checkpoint_rows(
        source_stats.selectExpr(
            "*", f"inline(concat(loaded, coalesce({missing_months_sql}, array())))"
        )
        .selectExpr(
            "*", f"sort_array(array_compact(array({peer_month_counts_sql}))) AS kindred"
        )
        .selectExpr(
            *SOURCE_MONTH_KEY,
            "trips",
            "typical",
            """coalesce((get(kindred, int((size(kindred) - 1) / 2)) + get(kindred, int(size(kindred) / 2))) / 2,
                        typical) AS own""",
        )
    )
    seasonality = baselines.groupBy("yyyymm").agg(
        F.expr("sum(trips / typical) AS levels"), F.expr("count_if(trips > 0) AS n")
    )
    with_peers = lookup_join(baselines, seasonality, ["yyyymm"]).withColumn(
        "peers", F.expr("n - int(trips > 0)")
    )
    return with_peers.selectExpr(
        *SOURCE_MONTH_KEY,
        "trips",
        "coalesce(try_divide(typical * levels - trips, peers), own) AS expected",
        f"""CASE WHEN trips = 0 THEN 'missing'
                 WHEN trips * {tolerance}d < expected
                      AND (peers >= {_MIN_PEERS} OR trips * sqrt({tolerance}d) < own) THEN 'low'
                 WHEN trips > expected * {tolerance}d
                      AND (peers >= {_MIN_PEERS} OR trips > own * sqrt({tolerance}d)) THEN 'high'
                 ELSE 'usual' END AS finding""",
    )


def find_ride_conflicts(trips_df: DataFrame) -> DataFrame:
    """Find duplicate ride ids within a source and classify them as ``repeat``, ``cross_month`` or ``conflict``.

    Most ids are unique. Duplicates are found by counting id hashes first, so only their rows are shuffled in full.
    """
    hashed_trips = trips_df.filter("ride_id IS NOT NULL").withColumn(
        "ride_hash", F.xxhash64("source_id", "ride_id")
    )
    duplicate_hashes = (
        hashed_trips.groupBy("ride_hash").count().filter("count > 1").drop("count")
    )
    versions = lookup_join(
        hashed_trips, duplicate_hashes, ["ride_hash"], "semi"
    ).groupBy("source_id", *TRIP_COLUMNS)
    rides = (
        versions.agg(
            F.count("*").alias("copies"),
            F.min("yyyymm").alias("first"),
            F.max("yyyymm").alias("last"),
        )
        .groupBy("source_id", "ride_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_yyyymm"),
            F.max("last").alias("last_yyyymm"),
        )
    )
    return rides.filter("row_count > 1").selectExpr(
        "*",
        """CASE WHEN versions > 1 THEN 'conflict' WHEN first_yyyymm <> last_yyyymm THEN 'cross_month'
                ELSE 'repeat' END AS kind""",
    )


def trips_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and implausible values in the current trips, per source and month."""
    return count_trip_defects(read_table(spark, data_dir, "trip_history"))


def monthly_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months whose current trip count is anomalous for the source and season."""
    return check_volumes(read_table(spark, data_dir, "trip_history"))


def ride_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ride ids in the current trips, distinguishing exact duplicates from conflicting records."""
    return find_ride_conflicts(read_current_trips(spark, data_dir))
