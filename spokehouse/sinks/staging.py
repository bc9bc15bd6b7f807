"""Stage the parsed records of a load as partitioned Parquet before loading them into warehouse tables."""

from __future__ import annotations

import logging
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokehouse.operators.branches import run_in_parallel
from spokehouse.schemas import TableSpec
from spokehouse.sinks.warehouse import Table, Warehouse
from spokehouse.workspace import unique_id

LOAD_PROBLEMS = TableSpec(
    "load_problems",
    {
        "table_name": "string",
        "publisher_id": "bigint",
        "partition_value": "string",
        "archive_id": "bigint",
        "problem": "string",
        "reported_at": "timestamp",
    },
)

logger = logging.getLogger(__name__)

# Concurrent Spark writes to one folder would share its temporary directory, so parallel branches report under a lock.
_LOAD_PROBLEMS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StagedLoad:
    """The accepted and rejected records of a load, read back from its staging folder."""

    folder: str
    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class LoadResult:
    """The number of rows that one load appended to a table, per partition."""

    table: str
    rows_by_partition: dict[str, int]

    @property
    def rows(self) -> int:
        return sum(self.rows_by_partition.values())


def stage(
    records: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    lineage_cols: list[str],
    *,
    clustered: bool = True,
) -> StagedLoad:
    """Write classified records to a new folder, in one pass, under ``accepted=<true|false>/<partition>=``.

    Files contain the table's columns, ``lineage_cols`` and the ``outcome``; rejected records also keep their
    ``defect`` and raw text. Records that are not already ``clustered`` by partition are shuffled first.
    """
    folder = warehouse.folder("staging", spec.name, unique_id())
    output_df = records.selectExpr(
        *spec.columns,
        *lineage_cols,
        "outcome",
        "defect",
        "IF(outcome = 'loaded', NULL, make_valid_utf8(record_text)) AS record_text",
        "outcome = 'loaded' AS accepted",
    )
    if not clustered:
        output_df = output_df.hint("rebalance", *spec.partition_by)
    output_df.write.partitionBy("accepted", *spec.partition_by).parquet(folder)
    staged_df = records.sparkSession.read.schema(output_df.schema).parquet(folder)
    return StagedLoad(
        folder, staged_df.filter("accepted"), staged_df.filter("NOT accepted")
    )


def load_rows(rows: DataFrame, table: Table) -> LoadResult:
    """Append staged rows to the table and return the row count per partition."""
    counts_df = rows.groupBy(F.concat_ws("/", *table.spec.partition_by)).count()
    _, counts = run_in_parallel(
        table.spark, lambda: table.append(rows, clustered=True), counts_df.collect
    )
    result = LoadResult(table.name, dict(sorted(counts)))
    logger.info("%s rows by partition: %s", result.table, result.rows_by_partition)
    return result


def report_problems(warehouse: Warehouse, problems: DataFrame) -> None:
    """Record deliveries that failed to load in ``load_problems`` and log a warning."""
    observation = Observation()
    entries = problems.withColumn("reported_at", F.current_timestamp()).hint(
        "rebalance"
    )
    with _LOAD_PROBLEMS_LOCK:
        table = warehouse.table(LOAD_PROBLEMS)
        count = table.append(
            entries.observe(observation, F.collect_set("problem").alias("kinds")),
            clustered=True,
        )
    if count:
        problem_types = ", ".join(sorted(observation.get["kinds"]))
        logger.warning(
            "skipped deliveries: %d (%s); see %s", count, problem_types, table.name
        )
