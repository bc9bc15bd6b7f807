"""Load ids and audit logging. A load is one publisher's month or snapshot, written to one table by one run."""

from __future__ import annotations

import threading
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.schemas import LOAD_LOG, TRIPS, TableSpec
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.workspace import unique_id

# Concurrent Spark writes to one folder would share its temporary directory, so parallel branches log under a lock.
_LOAD_LOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class LoadRun:
    """Assigns ids and a timestamp to the loads of one run, and records them in ``load_log``."""

    warehouse: Warehouse
    loaded_at: datetime
    run_id: str = field(default_factory=unique_id)

    @classmethod
    def start(cls, warehouse: Warehouse) -> LoadRun:
        """Create a run at the warehouse's ``load_time``, defaulting to the current UTC time."""
        return cls(
            warehouse, warehouse.load_time or datetime.now(UTC).replace(tzinfo=None)
        )

    def stamp(self, trips: DataFrame) -> DataFrame:
        """Add the ``load_id`` and ``loaded_at`` audit columns, preserving existing non-null values."""
        audit_cols = {"load_id": self._load_id(TRIPS), "loaded_at": self._time}
        return trips.withColumns(
            {
                name: F.coalesce(name, value) if name in trips.columns else value
                for name, value in audit_cols.items()
            }
        )

    def log(self, spec: TableSpec, loads: DataFrame, folder: str) -> None:
        """Record loads, each with a publisher, partition, ``archive_id`` and ``problem`` (null on success).

        Call this after writing the rows, so that a crashed run leaves unlogged rows rather than a false success.
        """
        partition_col = spec.partition_by[0]
        entries = loads.select(
            self._load_id(spec).alias("load_id"),
            *(
                (F.col(name) if name in spec.columns else F.lit(None)).alias(name)
                for name in ("source_id", "feed_id")
            ),
            self._time.alias("started_at"),
            # Loads in a run share the staging folder, so a URI fragment distinguishes them.
            F.concat(F.lit(f"{folder}#"), self._load_id(spec).cast("string")).alias(
                "uri"
            ),
            F.lit(self.warehouse.dataset).alias("dataset"),
            F.expr("IF(problem IS NULL, 'SUCCEEDED', 'FAILED') AS status"),
            F.lit(spec.name).alias("table_name"),
            F.col(partition_col).cast("string").alias("partition_value"),
            "archive_id",
        )
        with _LOAD_LOG_LOCK:
            self.warehouse.table(LOAD_LOG).append(entries, clustered=True)

    @property
    def _time(self) -> Column:
        return F.lit(self.loaded_at.isoformat()).cast("timestamp_ntz")

    def _load_id(self, spec: TableSpec) -> Column:
        publisher_col = "source_id" if "source_id" in spec.columns else "feed_id"
        return F.shiftrightunsigned(
            F.xxhash64(
                F.lit(self.run_id), F.lit(spec.name), publisher_col, *spec.partition_by
            ),
            1,
        )
