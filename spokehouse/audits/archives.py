"""Audits of landed trip archives: contents, differences between reissues, and reconciliation with the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.ingest.trip_archives import read_archive_trips, classify_archives
from spokehouse.operators.checkpoints import checkpoint_rows, materialize_with_stats
from spokehouse.operators.harmonize import parse_headers, split_records
from spokehouse.operators.history import current_trips
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.multisets import TRIP_CHANGE_COLUMNS, count_trip_changes
from spokehouse.operators.ordering import with_previous_row
from spokehouse.plans.archives import (
    choose_trip_archives,
    parse_trip_archive_names,
    with_content,
)
from spokehouse.schemas import SOURCE_MONTH_KEY, TRIP_COLUMNS, TRIP_ROWS
from spokehouse.sources.archives import (
    explode_records,
    list_members,
    read_blocks,
    repartition_blocks,
)
from spokehouse.sources.tables import read_table
from spokehouse.sources.unzip import JUNK_MEMBER_PATTERN, TRIP_MEMBERS


def list_archive_members(archives: DataFrame) -> DataFrame:
    """List the members of intact archives, classified as ``folder``, ``junk``, ``trips`` (ingested) or ``other``."""
    members = list_members(archives.select("archive_id", "file_bytes")).filter(
        "member_no IS NOT NULL"
    )
    return members.selectExpr(
        "archive_id",
        "member_no",
        "member_name",
        "size_bytes",
        f"""CASE WHEN endswith(member_name, '/') THEN 'folder'
                 WHEN member_name RLIKE r'{JUNK_MEMBER_PATTERN}' THEN 'junk'
                 WHEN endswith(lower(member_name), '.csv') THEN 'trips'
                 ELSE 'other' END AS kind""",
    )


def check_archives(archives: DataFrame) -> DataFrame:
    """Return the status and the member and record counts of each landed file.

    ``status`` is ``stray`` (unrecognised file name), ``broken``, ``no_csv``, ``no_records`` or ``ok``.
    """
    parsed_archives = parse_trip_archive_names(archives).selectExpr(
        "archive_id", "yyyymm", "IF(yyyymm IS NULL, NULL, file_bytes) AS file_bytes"
    )
    blocks = parse_headers(
        repartition_blocks(read_blocks(parsed_archives, TRIP_MEMBERS))
    )
    member_counts = (
        split_records(explode_records(blocks, keep_empty=True))
        .groupBy("archive_id", "yyyymm", "intact", "member_no")
        .agg(
            F.count("record_no").alias("records"),
            F.expr("count(record_no, defect) AS malformed"),
        )
    )
    archive_counts = member_counts.groupBy("archive_id", "yyyymm", "intact").agg(
        F.count("member_no").alias("trip_members"),
        F.sum("records").alias("records"),
        F.sum("malformed").alias("malformed"),
    )
    return archive_counts.selectExpr(
        "archive_id",
        "yyyymm",
        """CASE WHEN yyyymm IS NULL THEN 'stray' WHEN NOT intact THEN 'broken' WHEN trip_members = 0 THEN 'no_csv'
                WHEN records = 0 THEN 'no_records' ELSE 'ok' END AS status""",
        *(
            f"IF(intact, {column}, NULL) AS {column}"
            for column in ("trip_members", "records", "malformed")
        ),
    )


def find_redundant_archives(archives: DataFrame) -> DataFrame:
    """Return each landed file's size, checksum and ``role``: ``chosen`` for its month, ``superseded`` or ``stray``.

    ``copy_of`` is the earliest landed file with identical content, regardless of name or source. A chosen archive
    that duplicates another month's archive was published under the wrong name.
    """
    files = checkpoint_rows(
        parse_trip_archive_names(archives).selectExpr(
            "archive_id",
            *SOURCE_MONTH_KEY,
            "landed_at",
            "bigint(length(file_bytes)) AS size_bytes",
            "sha2(file_bytes, 256) AS sha256",
        )
    )
    originals = files.groupBy("sha256").agg(
        F.expr("min_by(archive_id, struct(landed_at, archive_id)) AS original_id")
    )
    selected = choose_trip_archives(archives).selectExpr(
        "archive_id", "true AS is_chosen"
    )
    return lookup_join(
        files.join(selected, "archive_id", "left"), originals, ["sha256"]
    ).selectExpr(
        "archive_id",
        *SOURCE_MONTH_KEY,
        "size_bytes",
        "sha256",
        "CASE WHEN yyyymm IS NULL THEN 'stray' WHEN is_chosen THEN 'chosen' ELSE 'superseded' END AS role",
        "nullif(original_id, archive_id) AS copy_of",
    )


def diff_reissues(archives: DataFrame) -> DataFrame:
    """Compare the valid trips of each readable archive with the previous version for that month, as multisets.

    Only months with multiple versions are read. An intermediate version is parsed once and reused for both of
    its comparisons.
    """
    pairs = checkpoint_rows(_with_previous_archive(archives))
    pair_sides = pairs.selectExpr(
        "archive_id AS compared_id",
        "stack(2, archive_id, true, previous_archive_id, false) AS (archive_id, is_later)",
    )
    versions = pair_sides.groupBy("archive_id").agg(
        F.collect_list(F.struct("compared_id", "is_later")).alias("sides")
    )
    trips = classify_archives(with_content(archives, versions)).filter(
        "outcome = 'loaded'"
    )
    changes = count_trip_changes(
        trips.selectExpr(*TRIP_COLUMNS, "inline(sides)"), ["compared_id"]
    )
    changes = changes.withColumnRenamed("compared_id", "archive_id")
    return pairs.join(changes, "archive_id", "left").fillna(0, TRIP_CHANGE_COLUMNS)


def _with_previous_archive(archives: DataFrame) -> DataFrame:
    """Pair each readable reissue with its readable predecessor (``previous_archive_id``) by source and month."""
    listing = (
        parse_trip_archive_names(archives)
        .filter("yyyymm IS NOT NULL")
        .select("archive_id", *SOURCE_MONTH_KEY, "landed_at")
    )
    reissued = (
        listing.groupBy(*SOURCE_MONTH_KEY).count().filter("count > 1").drop("count")
    )
    members = list_members(
        with_content(
            archives, lookup_join(listing, reissued, SOURCE_MONTH_KEY, "semi")
        ),
        TRIP_MEMBERS,
    )
    readable = (
        members.filter("member_no IS NOT NULL").select(*listing.columns).distinct()
    )
    pairs = with_previous_row(
        readable, SOURCE_MONTH_KEY, ["landed_at", "archive_id"]
    ).filter("previous IS NOT NULL")
    return pairs.selectExpr(
        "archive_id", "previous.archive_id AS previous_archive_id", *SOURCE_MONTH_KEY
    )


def reconcile_archives(archives: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile the selected archives' valid trips with the current table rows, as multisets per source and month.

    Table rows for months without an archive are only counted, to avoid shuffling their values.
    """
    current = current_trips(history)
    selected_months = materialize_with_stats(
        choose_trip_archives(archives).select(*SOURCE_MONTH_KEY)
    )
    rows_to_compare = lookup_join(
        current, selected_months, SOURCE_MONTH_KEY, "semi"
    ).select(*TRIP_ROWS.columns)
    rows_to_count = lookup_join(
        current.select(*SOURCE_MONTH_KEY), selected_months, SOURCE_MONTH_KEY, "anti"
    )
    table_rows = rows_to_compare.unionByName(
        rows_to_count, allowMissingColumns=True
    ).withColumn("in_table", F.lit(True))
    archive_rows = read_archive_trips(archives).withColumn("in_table", F.lit(False))
    monthly_counts = (
        archive_rows.union(table_rows)
        .groupBy(*TRIP_ROWS.columns)
        .agg(
            F.expr("count_if(NOT in_table) AS archived"),
            F.count_if("in_table").alias("loaded"),
        )
        .groupBy(*SOURCE_MONTH_KEY)
        .agg(
            F.sum("archived").alias("archive_rows"),
            F.sum("loaded").alias("table_rows"),
            F.expr("sum(least(archived, loaded)) AS matched_rows"),
        )
    )
    return monthly_counts.selectExpr(
        "*",
        """CASE WHEN table_rows = 0 THEN 'not_loaded' WHEN archive_rows = 0 THEN 'no_archive_rows'
                WHEN archive_rows = matched_rows AND table_rows = matched_rows THEN 'equal'
                ELSE 'differs' END AS status""",
    )


def archive_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each landed trip archive and show which would be ingested."""
    return list_archive_members(read_table(spark, data_dir, "trip_archives"))


def archive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed trip archive's name and integrity, and count its CSV members and malformed records."""
    return check_archives(read_table(spark, data_dir, "trip_archives"))


def archive_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed trip archives are still needed and which are superseded, unrecognised or duplicates."""
    return find_redundant_archives(read_table(spark, data_dir, "trip_archives"))


def archive_reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trip changes introduced by each reissue of a monthly archive."""
    return diff_reissues(read_table(spark, data_dir, "trip_archives"))


def archive_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per month, how reloading the landed archives would change the trip table."""
    return reconcile_archives(
        read_table(spark, data_dir, "trip_archives"),
        read_table(spark, data_dir, "trip_history"),
    )
