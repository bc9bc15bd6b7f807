"""Running totals stored as per-batch deltas, so that an update does not read or rewrite the full totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.schemas import TableSpec
from spokehouse.sinks.warehouse import Table, Warehouse

# Tiered compaction: every Nth batch merges the deltas since the previous Nth batch, and likewise for each power of N.
MERGE_EVERY = 16


@dataclass(frozen=True)
class RunningTotals:
    """A view ``name`` that aggregates the table ``<name>_deltas``, which is partitioned by batch id.

    ``totals`` maps each measure column to its aggregate function; the other columns of ``spec`` are the grouping key.
    The active partitions depend only on the latest batch id, so a retried batch writes the same
    partition from the same inputs. Compaction rewrites a row once for each power of :data:`MERGE_EVERY`.
    """

    spec: TableSpec
    totals: dict[str, str]

    def add(self, warehouse: Warehouse, delta: DataFrame, batch_id: int) -> None:
        table = self._deltas(warehouse)
        # The previous batch can no longer be retried, so the partitions it compacted are safe to drop.
        obsolete_ids = _covering_partition_ids(batch_id - 1) - _covering_partition_ids(
            batch_id
        )
        if ids_to_compact := _covering_partition_ids(
            batch_id
        ) - _covering_partition_ids(batch_id + 1):
            previous_deltas = (
                table.read()
                .filter(F.col("batch_id").isin(*ids_to_compact))
                .drop("batch_id")
            )
            delta = (
                previous_deltas.unionByName(delta)
                .groupBy(*self._key)
                .agg(*map(F.expr, self._aggregates))
            )
        table.replace_partitions(
            delta.withColumn("batch_id", F.lit(batch_id)),
            [(old_id,) for old_id in obsolete_ids],
        )
        self._publish(warehouse, batch_id + 1)

    def read(self, warehouse: Warehouse) -> DataFrame:
        partitions = warehouse.spark.sql(
            f"SHOW PARTITIONS {self._deltas(warehouse).name}"
        ).collect()
        return self._publish(
            warehouse,
            max((int(row[0].split("=")[1]) + 1 for row in partitions), default=0),
        )

    def _publish(self, warehouse: Warehouse, num_batches: int) -> DataFrame:
        view = f"{warehouse.dataset}.{self.spec.name}"
        active_ids = sorted(_covering_partition_ids(num_batches)) or [0]
        columns = (
            [*self._key, *self._aggregates]
            if len(active_ids) > 1
            else list(self.spec.columns)
        )
        warehouse.spark.sql(
            f"""CREATE OR REPLACE VIEW {view} AS SELECT {", ".join(columns)} FROM {self._deltas(warehouse).name}
                WHERE batch_id IN ({", ".join(map(str, active_ids))}) {"GROUP BY ALL" if len(active_ids) > 1 else ""}"""
        )
        return warehouse.spark.table(view)

    def _deltas(self, warehouse: Warehouse) -> Table:
        columns = {**self.spec.columns, "batch_id": "bigint"}
        return warehouse.table(
            TableSpec(f"{self.spec.name}_deltas", columns, ("batch_id",))
        )

    @property
    def _key(self) -> list[str]:
        return [name for name in self.spec.columns if name not in self.totals]

    @property
    def _aggregates(self) -> list[str]:
        return [
            f"{function}({name}) AS {name}" for name, function in self.totals.items()
        ]


def _covering_partition_ids(num_batches: int) -> set[int]:
    """Return the ids of the partitions that together cover each of the first ``num_batches`` batches exactly once."""
    partition_ids, span = set(), 1
    while num_batches > 0:
        while num_batches % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        partition_ids.add(num_batches - 1)
        num_batches -= span
    return partition_ids
