"""Ingest monthly ZIP archives of trip CSV files with schema drift into one typed table partitioned by month."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.branches import run_in_parallel
from spokehouse.operators.checkpoints import Materialized, materialize_with_stats
from spokehouse.operators.harmonize import (
    map_fields_to_columns,
    classify_trips,
    parse_headers,
    split_records,
    with_computed,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.archives import (
    Workload,
    filter_archives_by_months,
    choose_trip_archives,
    with_content,
)
from spokehouse.schemas import (
    SOURCE_MONTH_KEY,
    TRIP_FIELDS,
    TRIP_ROWS,
    TRIPS,
    TableSpec,
)
from spokehouse.sinks.load_log import LoadRun
from spokehouse.sinks.staging import (
    LoadResult,
    StagedLoad,
    load_rows,
    report_problems,
    stage,
)
from spokehouse.sinks.warehouse import Table, Warehouse
from spokehouse.sources.archives import (
    explode_records,
    read_blocks,
    repartition_blocks,
    with_overflow_chunks,
)
from spokehouse.sources.tables import read_table
from spokehouse.sources.unzip import TRIP_MEMBERS

ARCHIVE_KEY = [*SOURCE_MONTH_KEY, "archive_id"]
LINEAGE_COLUMNS = ["archive_id", "member_no", "record_no", "piece_no"]

RAW_TRIPS = TableSpec(
    "trips_raw",
    {
        "source_id": "bigint",
        "yyyymm": "string",
        "archive_id": "bigint",
        "member_no": "int",
        "record_no": "bigint",
        "column_names": "array<string>",
        "field_values": "array<string>",
    },
    ("yyyymm",),
)


def classify_archives(contents: DataFrame, together: str = "archive_id") -> DataFrame:
    """Parse each record in the archives' trip members into trip fields and assign an ``outcome``.

    An unreadable archive produces a single row with outcome ``broken`` or ``no_csv``. The output is
    clustered by the column named in ``together``.
    """
    blocks = repartition_blocks(read_blocks(contents, TRIP_MEMBERS), together)
    return classify_blocks(map_fields_to_columns(parse_headers(blocks), TRIP_FIELDS))


def classify_blocks(
    blocks: DataFrame, classify_fn: Callable[[DataFrame], DataFrame] = classify_trips
) -> DataFrame:
    """Classify blocks with mapped headers. Overflow chunks of oversized malformed records become ``continued`` rows."""
    records = explode_records(blocks, keep_empty=True)
    classified = classify_fn(
        records.filter(
            "record_no IS NOT NULL OR member_no IS NULL OR overflow IS NOT NULL"
        )
    )
    outcome_sql = "CASE WHEN NOT intact THEN 'broken' WHEN member_no IS NULL THEN 'no_csv' ELSE outcome END"
    return with_overflow_chunks(classified.withColumn("outcome", F.expr(outcome_sql)))


def get_selected_contents(archives: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the binary content, source and month of the selected archives."""
    return with_content(archives, selected.select(*ARCHIVE_KEY))


def get_bucketed_contents(
    archives: DataFrame, selected: DataFrame | Materialized
) -> DataFrame:
    """Like :func:`get_selected_contents`, plus a ``lane`` bucket for writing by month. Other months are pruned."""
    workload = Workload(
        (
            selected
            if isinstance(selected, Materialized)
            else selected.select(*ARCHIVE_KEY)
        ),
        "yyyymm",
    )
    return workload.contents(
        filter_archives_by_months(archives, sorted(workload.archives_by_partition))
    )


def read_archive_trips(archives: DataFrame) -> DataFrame:
    """Return the valid trips from each month's selected archive without writing anything."""
    classified = classify_archives(
        get_selected_contents(archives, choose_trip_archives(archives))
    )
    return classified.filter("outcome = 'loaded'").select(*TRIP_ROWS.columns)


def stage_archives(
    archives: DataFrame, selected: DataFrame | Materialized, warehouse: Warehouse
) -> StagedLoad:
    """Unpack the selected archives once and stage the trips and rejected records, partitioned by month."""
    classified = classify_archives(
        get_bucketed_contents(archives, selected), together="lane"
    )
    return stage(classified, TRIP_ROWS, warehouse, LINEAGE_COLUMNS)


def find_unreadable_archives(staged: StagedLoad) -> DataFrame:
    """Return the staged archives whose ``problem`` is ``broken`` or ``no_csv``."""
    return staged.rejected.filter("member_no IS NULL").selectExpr(
        *SOURCE_MONTH_KEY, "archive_id", "outcome AS problem"
    )


def report_skipped_months(warehouse: Warehouse, problems: DataFrame) -> None:
    """Report months that were not loaded, given their ``source_id``, ``yyyymm``, ``archive_id`` and ``problem``."""
    report = problems.selectExpr(
        f"'{TRIPS.name}' AS table_name",
        "source_id AS publisher_id",
        "yyyymm AS partition_value",
        "archive_id",
        "problem",
    )
    report_problems(warehouse, report)


@dataclass(frozen=True)
class TripLoad:
    """Loads staged archives into the trip table, adding load metadata, logging the load and reporting problems.

    ``archives`` holds each archive's source, month and ID. ``problems`` adds a ``problem`` column and may include
    months that have no archive.
    """

    warehouse: Warehouse
    staged: StagedLoad
    archives: DataFrame
    trips: DataFrame
    problems: DataFrame

    @classmethod
    def stage(
        cls, archives: DataFrame, selected: DataFrame, warehouse: Warehouse
    ) -> TripLoad:
        archive_keys = materialize_with_stats(selected.select(*ARCHIVE_KEY))
        staged = stage_archives(archives, archive_keys, warehouse)
        return cls(
            warehouse,
            staged,
            archive_keys.rows,
            staged.accepted,
            find_unreadable_archives(staged),
        )

    def outcomes(self) -> DataFrame:
        """Return one row per archive with its ``problem``, which is null on success."""
        combined = self.archives.unionByName(
            self.problems.filter("archive_id IS NOT NULL"), allowMissingColumns=True
        )
        return combined.groupBy(*ARCHIVE_KEY).agg(F.max("problem").alias("problem"))

    def append(self) -> LoadResult:
        return self._load(load_rows)

    def replace_months(self) -> None:
        """Overwrite only the source and month pairs that have trips in this load."""
        self._load(
            lambda trips, table: table.replace_slices(
                trips, trips.select(*SOURCE_MONTH_KEY), clustered=True
            )
        )

    def _load[Result](self, write_fn: Callable[[DataFrame, Table], Result]) -> Result:
        run = LoadRun.start(self.warehouse)
        table = self.warehouse.table(TRIPS)

        def write_and_log() -> Result:
            result = write_fn(run.stamp(self.trips), table)
            run.log(TRIPS, self.outcomes(), self.staged.folder)
            return result

        return run_in_parallel(
            table.spark,
            write_and_log,
            lambda: report_skipped_months(self.warehouse, self.problems),
        )[0]


def ingest_archives(archives: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Append each month's selected archive to the trip table. Bad records and archives do not block the rest."""
    return TripLoad.stage(archives, choose_trip_archives(archives), warehouse).append()


def ingest_archives_strict(
    archives: DataFrame, warehouse: Warehouse, months: list[str] | None = None
) -> DataFrame:
    """Append each source's month in full, or reject it entirely if any timestamp or coordinate fails to cast.

    Returns every selected archive with its ``status`` and ``invalid_records`` count.
    """
    archives = filter_archives_by_months(archives, months)
    load = TripLoad.stage(archives, choose_trip_archives(archives), warehouse)
    failures = materialize_with_stats(
        load.staged.rejected.filter("outcome IN ('broken', 'no_csv', 'invalid')")
        .groupBy(
            *SOURCE_MONTH_KEY,
            "archive_id",
            F.expr("IF(outcome = 'invalid', 'invalid_value', outcome) AS problem"),
        )
        .agg(F.expr("count_if(outcome = 'invalid') AS invalid_records"))
    )
    replace(
        load,
        trips=lookup_join(load.trips, failures, ["archive_id"], "anti"),
        problems=failures.rows,
    ).append()
    return load.archives.join(failures.rows, ARCHIVE_KEY, "left").selectExpr(
        *SOURCE_MONTH_KEY,
        "archive_id",
        "coalesce(problem, 'loaded') AS status",
        "coalesce(invalid_records, 0) AS invalid_records",
    )


def with_stored_row_count(
    months: DataFrame, warehouse: Warehouse, column_name: str
) -> DataFrame:
    """Add the trip table's row count for each source and month as ``column_name``."""
    counts = warehouse.table(TRIPS).read().groupBy(*SOURCE_MONTH_KEY).count()
    return months.join(counts, SOURCE_MONTH_KEY, "left").selectExpr(
        *months.columns, f"coalesce(count, 0) AS {column_name}"
    )


def union_raw_records(archives: DataFrame) -> DataFrame:
    """Union the selected archives' well-formed records by column name, keeping all source columns as strings."""
    contents = get_bucketed_contents(archives, choose_trip_archives(archives))
    headers = parse_headers(
        repartition_blocks(read_blocks(contents, TRIP_MEMBERS), together="lane")
    )
    headers = with_computed(
        headers, column_names=F.expr("sort_array(array_distinct(names))")
    )
    headers = with_computed(
        headers,
        positions=F.expr(
            "transform(column_names, name -> array_position(names, name))"
        ),
    )
    records = split_records(explode_records(headers)).filter("defect IS NULL")
    return records.withColumn(
        "field_values",
        F.expr(
            "transform(positions, position -> nullif(get(cells, int(position) - 1), ''))"
        ),
    ).select(*RAW_TRIPS.columns)


def trips_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed months into an empty warehouse and return the trip table."""
    warehouse = Warehouse.scratch(spark)
    ingest_archives(read_table(spark, data_dir, "trip_archives"), warehouse)
    return warehouse.table(TRIPS).read().select(*TRIP_ROWS.columns)


def trips_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and loaded row count of each source and month under all-or-nothing loading."""
    warehouse = Warehouse.scratch(spark)
    statuses = ingest_archives_strict(
        read_table(spark, data_dir, "trip_archives"), warehouse
    )
    return with_stored_row_count(statuses, warehouse, "rows_loaded")


def trips_raw_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the raw table: all well-formed CSV records of the selected archives, with all columns uncast."""
    table = Warehouse.scratch(spark).table(RAW_TRIPS)
    table.replace_all(
        union_raw_records(read_table(spark, data_dir, "trip_archives")), clustered=True
    )
    return table.read()
