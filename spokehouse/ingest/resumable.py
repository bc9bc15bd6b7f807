"""Resumable archive ingestion that loads each source and month exactly once, wherever it is interrupted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.ingest.trip_archives import TripLoad
from spokehouse.operators.checkpoints import materialize_with_stats
from spokehouse.plans.archives import choose_trip_archives
from spokehouse.schemas import SOURCE_MONTH_KEY, TRIPS, TableSpec
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.tables import read_table

# One row per processed archive; ``problem`` is null if the archive loaded successfully.
PROGRESS = TableSpec(
    "trip_ingest_progress",
    {
        "run_no": "int",
        "source_id": "bigint",
        "yyyymm": "string",
        "archive_id": "bigint",
        "problem": "string",
    },
)


class ResumableIngest:
    """A single run of an exactly-once load per source and month. Only the progress table carries state between runs.

    Each month is written before its progress is recorded. A write overwrites only that source and month, so a month
    that an earlier run wrote but did not record can safely be written again. Late-arriving sources remain pending,
    as do months whose unreadable archive has been reissued.
    """

    def __init__(self, archives: DataFrame, warehouse: Warehouse) -> None:
        self._archives = archives
        self._warehouse = warehouse
        self._progress = warehouse.table(PROGRESS)
        progress = self._progress.read()
        self.run_no = (progress.selectExpr("max(run_no)").first()[0] or 0) + 1
        not_loaded = choose_trip_archives(archives).join(
            progress.filter("problem IS NULL"), SOURCE_MONTH_KEY, "anti"
        )
        selected = materialize_with_stats(
            not_loaded.join(progress, "archive_id", "anti"),
            months="collect_set(yyyymm)",
        )
        self._chosen = selected.rows
        self.pending = sorted(selected.metrics["months"])
        if self.pending:
            # A row with only a run number marks the start of that run.
            start_marker_exprs = (
                f"{self.run_no if name == 'run_no' else 'NULL'} AS {name}"
                for name in PROGRESS.columns
            )
            self._progress.append(
                warehouse.spark.sql(f"SELECT {', '.join(start_marker_exprs)}"),
                clustered=True,
            )

    def write(self, months: list[str]) -> TripLoad:
        """Overwrite the pending sources' rows for these months with the trips from the selected archives."""
        load = TripLoad.stage(
            self._archives,
            self._chosen.filter(F.col("yyyymm").isin(months)),
            self._warehouse,
        )
        load.replace_months()
        return load

    def finish(self, before: str | None = None, months_per_step: int = 24) -> None:
        """Load all pending months, or those earlier than ``before``, in batches. A failure loses at most one batch."""
        months = [month for month in self.pending if before is None or month < before]
        for start in range(0, len(months), months_per_step):
            batch = months[start : start + months_per_step]
            self._progress.append(
                self.write(batch).outcomes().withColumn("run_no", F.lit(self.run_no))
            )
            self.pending = [month for month in self.pending if month not in batch]

    def summary(self) -> DataFrame:
        """Return the archive ID, row count and completing run for each source and month in the table."""
        counts = self._warehouse.table(TRIPS).read().groupBy(*SOURCE_MONTH_KEY).count()
        return counts.join(
            self._progress.read().filter("problem IS NULL"), SOURCE_MONTH_KEY, "left"
        ).selectExpr(
            *SOURCE_MONTH_KEY,
            "archive_id",
            "count AS row_count",
            "run_no AS finished_in_run",
        )


def trips_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between writing a 2024 month and recording its progress, then resume in a second run."""
    archives = read_table(spark, data_dir, "trip_archives")
    warehouse = Warehouse.scratch(spark)

    interrupted = ResumableIngest(archives, warehouse)
    interrupted.finish(before="202401")
    for month in interrupted.pending:
        if not interrupted.write([month]).trips.isEmpty():
            break

    restarted = ResumableIngest(archives, warehouse)
    restarted.finish()
    return restarted.summary()
