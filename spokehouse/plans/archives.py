"""Archive selection from the landing listing, based on file names and timestamps without reading file contents."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.casts import DATE_PATTERN
from spokehouse.operators.checkpoints import Materialized, materialize_with_stats
from spokehouse.operators.history import get_latest_loads
from spokehouse.operators.joins import fits_broadcast, lookup_join
from spokehouse.plans.months import (
    FIRST_PUBLISHED_MONTH,
    RUN_DATE,
    RunSettings,
    build_source_months,
)
from spokehouse.schemas import FEED_SNAPSHOT_KEY, SOURCE_MONTH_KEY
from spokehouse.settings import BROADCAST_ARCHIVE_IDS
from spokehouse.sources.tables import read_table

PRIMARY_STEM = "bikeshare"
LEGACY_STEM = "legacy"

# Candidate archives are ranked by these columns in descending order.
TRIP_PRIORITY_COLUMNS = ["is_primary", "landed_at", "archive_id"]
FEED_PRIORITY_COLUMNS = ["gtfs_snapshot_date", "landed_at", "archive_id"]

# High enough to balance the tasks of a load, and low enough that a small table partition is written as one file.
_PARTITIONS_PER_CORE = 8


def parse_trip_archive_names(archives: DataFrame) -> DataFrame:
    """Add ``yyyymm`` (null for an unrecognised name) and ``is_primary``, both parsed from the file name."""
    pattern = rf"\A(\d{{4}}(?:0[1-9]|1[0-2]))-(?:{PRIMARY_STEM}|{LEGACY_STEM})-tripdata\.zip\z"
    return archives.selectExpr(
        "*",
        f"nullif(regexp_extract(file_name, r'{pattern}', 1), '') AS yyyymm",
        f"contains(file_name, '-{PRIMARY_STEM}-') AS is_primary",
    )


def parse_feed_archive_names(archives: DataFrame) -> DataFrame:
    """Add ``gtfs_snapshot_date``, parsed from the file name (null for an unrecognised name)."""
    pattern = rf"\AFEED_({DATE_PATTERN})\.zip\z"
    return archives.selectExpr(
        "*",
        f"try_cast(regexp_extract(file_name, r'{pattern}', 1) AS date) AS gtfs_snapshot_date",
    )


def filter_archives_by_months(
    archives: DataFrame, months: list[str] | None
) -> DataFrame:
    """Filter trip archives by the month in their file name (None keeps all). The filter is pushed down to the scan."""
    if months is None:
        return archives
    file_names = [
        f"{month}-{stem}-tripdata.zip"
        for month in months
        for stem in (PRIMARY_STEM, LEGACY_STEM)
    ]
    return archives.filter(F.col("file_name").isin(file_names))


def filter_archives_by_date(
    archives: DataFrame, snapshot_date: date | None
) -> DataFrame:
    """Filter feed archives by the date in their file name (None keeps all)."""
    return (
        archives
        if snapshot_date is None
        else archives.filter(F.col("file_name") == f"FEED_{snapshot_date}.zip")
    )


def select_preferred_archives(
    listing: DataFrame, group_cols: list[str], priority_cols: list[str]
) -> DataFrame:
    """Return the ``priority_cols`` of each group's top-ranked archive and the group's number of ``candidates``."""
    rank_fields = ", ".join(
        column for column in priority_cols if column not in group_cols
    )
    preferred = listing.groupBy(*group_cols).agg(
        F.expr(f"max(struct({rank_fields})) AS best"), F.count("*").alias("candidates")
    )
    return preferred.select(*group_cols, "best.*", "candidates")


def choose_trip_archives(archives: DataFrame) -> DataFrame:
    """Select one archive per source and month: primary name over legacy, then latest ``landed_at``, then highest id."""
    listing = parse_trip_archive_names(archives).filter("yyyymm IS NOT NULL")
    return select_preferred_archives(
        listing, SOURCE_MONTH_KEY, [*TRIP_PRIORITY_COLUMNS, "file_name"]
    )


def choose_feed_archives(archives: DataFrame) -> DataFrame:
    """Select one archive per feed and snapshot date: latest ``landed_at``, then highest id."""
    listing = parse_feed_archive_names(archives).filter(
        "gtfs_snapshot_date IS NOT NULL"
    )
    return select_preferred_archives(
        listing, FEED_SNAPSHOT_KEY, FEED_PRIORITY_COLUMNS
    ).select("archive_id", *FEED_SNAPSHOT_KEY)


def with_content(archives: DataFrame, selected: DataFrame | Materialized) -> DataFrame:
    """Add each archive's ``file_bytes`` to ``selected``, which must have one row per ``archive_id``.

    File contents are not shuffled even if ``selected`` is too large to broadcast, provided that its columns can be
    derived from the archive rows and file names. Those columns are then recomputed and only ids are broadcast:
    the selected ids or, as is typical in a large load, the few excluded ones. If ``selected`` has other columns,
    only the contents of the selected archives are shuffled.
    """
    selected = (
        selected
        if isinstance(selected, Materialized)
        else materialize_with_stats(selected)
    )
    if not fits_broadcast(selected):
        excluded = materialize_with_stats(
            archives.select("archive_id").join(
                selected.rows.select("archive_id"), "archive_id", "anti"
            )
        )
        id_filter, how = (
            (excluded, "anti")
            if excluded.count < selected.count
            else (selected, "semi")
        )
        if id_filter.count <= BROADCAST_ARCHIVE_IDS.value(archives.sparkSession):
            archives = archives.join(
                F.broadcast(id_filter.rows.select("archive_id")), "archive_id", how
            )
            parsed = (
                parse_feed_archive_names(parse_trip_archive_names(archives))
                if "file_name" in archives.columns
                else archives
            )
            if set(selected.rows.columns) <= set(parsed.columns):
                return parsed.select(*selected.rows.columns, "file_bytes")
    return lookup_join(
        archives.select("archive_id", "file_bytes"), selected, ["archive_id"]
    )


class Workload:
    """The archives selected for one load, counted per value (month or date) of the table's ``partition_col``."""

    def __init__(self, selected: DataFrame | Materialized, partition_col: str) -> None:
        self._chosen = (
            selected
            if isinstance(selected, Materialized)
            else materialize_with_stats(selected)
        )
        self._partition = F.col(partition_col).cast("string")
        self.archives_by_partition: dict[str, int] = dict(
            self._chosen.rows.groupBy(self._partition).count().collect()
        )

    def contents(self, archives: DataFrame) -> DataFrame:
        """Return the selected archives with their ``file_bytes`` and a bucket id (``lane``).

        Archives in a bucket are parsed and written together. Each bucket belongs to one table partition, and
        partitions get buckets in proportion to their archive count. A two-month load therefore uses every core,
        while a load of many months avoids each task writing a small file to every partition.
        """
        total_buckets = (
            _PARTITIONS_PER_CORE * archives.sparkSession.sparkContext.defaultParallelism
        )
        bucket_counts = {
            value: count * total_buckets // self._chosen.count
            for value, count in self.archives_by_partition.items()
        }
        split_partitions = [
            (value, num_buckets)
            for value, num_buckets in bucket_counts.items()
            if num_buckets > 1
        ]
        num_buckets = (
            F.create_map(*map(F.lit, chain(*split_partitions)))[self._partition]
            if split_partitions
            else F.lit(1)
        )
        bucket_id = F.xxhash64(
            self._partition,
            F.pmod(F.xxhash64("archive_id"), F.coalesce(num_buckets, F.lit(1))),
        )
        return with_content(archives, self._chosen).withColumn("lane", bucket_id)


def resolve_archives(archives: DataFrame, months: list[str]) -> DataFrame:
    """Return the selected archive and its status (``primary``, ``legacy`` or ``missing``) per source and month."""
    selected = choose_trip_archives(filter_archives_by_months(archives, months))
    resolved = build_source_months(archives, months).join(
        selected, SOURCE_MONTH_KEY, "left"
    )
    return resolved.selectExpr(
        *SOURCE_MONTH_KEY,
        "CASE WHEN archive_id IS NULL THEN 'missing' WHEN is_primary THEN 'primary' ELSE 'legacy' END AS status",
        "archive_id",
        "file_name",
        "landed_at",
        "coalesce(candidates, 0) AS candidates",
    )


def find_backlog(
    archives: DataFrame, history: DataFrame, settings: RunSettings
) -> DataFrame:
    """Find months that were ``never_loaded`` or are ``stale`` because their archive landed after their last load.

    ``in_next_run`` flags each source's latest backlog months that have an archive, up to the month limit.
    """
    months = RunSettings(settings.run_date, settings.start_month, None).months
    backlog = (
        build_source_months(
            archives.select("source_id").union(history.select("source_id")), months
        )
        .join(choose_trip_archives(archives), SOURCE_MONTH_KEY, "left")
        .join(get_latest_loads(history), SOURCE_MONTH_KEY, "left")
        .filter("loaded_at IS NULL OR landed_at > loaded_at")
        .withColumn(
            "turn",
            F.count("archive_id").over(
                Window.partitionBy("source_id").orderBy(F.desc("yyyymm"))
            ),
        )
    )
    return backlog.selectExpr(
        *SOURCE_MONTH_KEY,
        "IF(loaded_at IS NULL, 'never_loaded', 'stale') AS reason",
        "archive_id",
        f"archive_id IS NOT NULL AND turn <= {settings.max_months or len(months)} AS in_next_run",
    )


def archive_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each published month's archive per source, falling back to the legacy name and flagging missing ones."""
    months = RunSettings(RUN_DATE, FIRST_PUBLISHED_MONTH, None).months
    return resolve_archives(read_table(spark, data_dir, "trip_archives"), months)


def month_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that need loading, flagging those included in the next run."""
    archives = read_table(spark, data_dir, "trip_archives")
    return find_backlog(
        archives, read_table(spark, data_dir, "trip_history"), RunSettings(RUN_DATE)
    )
