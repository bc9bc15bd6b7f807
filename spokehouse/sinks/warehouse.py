"""Warehouse tables: Parquet-backed catalog tables with fixed schemas and idempotent loads."""

from __future__ import annotations

import copy
import logging
import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.checkpoints import (
    materialize_with_stats,
    materialize_as_parquet,
)
from spokehouse.operators.joins import fits_broadcast, lookup_join
from spokehouse.schemas import ROUTES, RUNS, STOP_TIMES, STOPS, TRIPS, TableSpec
from spokehouse.workspace import (
    exists,
    hadoop_path,
    literal_path,
    register_cleanup,
    new_scratch_dir,
    unique_id,
)

DEFAULT_DATASET = "transport"

_LOADED_TABLES = {spec.name: spec for spec in (TRIPS, STOPS, ROUTES, RUNS, STOP_TIMES)}

logger = logging.getLogger(__name__)


class Warehouse:
    """A dataset (catalog database) at a storage location, created on first use before any load runs.

    A dataset already registered at a different location is rejected, since its tables would be written elsewhere.
    """

    def __init__(
        self, spark: SparkSession, location: str, dataset: str = DEFAULT_DATASET
    ) -> None:
        if not location or not str(location).strip():
            raise ValueError("an output location is required")
        if not re.fullmatch(r"\w+(\.\w+)?", dataset, re.ASCII):
            raise ValueError(
                f"a dataset is named NAME or CATALOG.NAME, not {dataset!r}"
            )
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.dataset = (
            dataset if "." in dataset else f"{spark.catalog.currentCatalog()}.{dataset}"
        )
        self.load_time: datetime | None = None
        self._shapes: dict[str, TableSpec] = {}
        self._tables_folder = hadoop_path(spark, self.folder(dataset))[1].toString()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.dataset} LOCATION :folder",
            {"folder": self._tables_folder},
        )
        registered_path = hadoop_path(
            spark, spark.catalog.getDatabase(self.dataset).locationUri
        )[1]
        if not registered_path.equals(hadoop_path(spark, self._tables_folder)[1]):
            raise ValueError(
                f"the dataset {self.dataset} lies in {registered_path}, not in {self._tables_folder}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, dataset: str = DEFAULT_DATASET) -> Warehouse:
        """Create an empty warehouse in the session's shared directory, for runs that need isolated tables.

        The dataset gets a unique suffix and is dropped when the enclosing scratch scope exits.
        """
        warehouse = cls(
            spark, new_scratch_dir(spark, "warehouse"), f"{dataset}_{unique_id()}"
        )
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE {warehouse.dataset} CASCADE")
        )
        return warehouse

    def at(self, load_time: datetime) -> Warehouse:
        """Return a copy of this warehouse that timestamps loads with ``load_time`` instead of the current time."""
        warehouse = copy.copy(self)
        warehouse.load_time = load_time
        return warehouse

    def table_folder(self, name: str) -> str:
        return f"{self._tables_folder}/{name.lower()}"

    def folder(self, *parts: str) -> str:
        return "/".join([self.location, *parts])

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table. Raise on a schema or partitioning mismatch, since a write could lose rows."""
        table = Table(self.spark, f"{self.dataset}.{spec.name}", spec)
        if not self.spark.catalog.tableExists(table.name):
            table.create()
        elif self._shapes.get(spec.name) != spec and _normalise_spec(
            self.find(spec.name).spec
        ) != _normalise_spec(spec):
            raise ValueError(
                f"{table.name} has other columns or partitions than this job writes"
            )
        self._shapes[spec.name] = spec
        return table

    def find(self, name: str) -> Table | None:
        """Return the table with its stored schema, or None. Recover it from its files if it is not in the catalog."""
        table_name = f"{self.dataset}.{name}"
        if self.spark.catalog.tableExists(table_name):
            columns = dict(self.spark.table(table_name).dtypes)
            # DESCRIBE repeats the partition columns after the full column list.
            trailing = [
                row.col_name
                for row in self.spark.sql(f"DESCRIBE {table_name}").collect()[
                    len(columns) :
                ]
            ]
            return Table(
                self.spark,
                table_name,
                TableSpec(name, columns, tuple(filter(columns.get, trailing))),
            )
        if not exists(self.spark, self.table_folder(name)):
            return None
        if name in _LOADED_TABLES:
            return self.table(_LOADED_TABLES[name])
        stored_df = self.spark.read.parquet(literal_path(self.table_folder(name)))
        if any("=" in path.split("/")[-2] for path in stored_df.inputFiles()):
            raise ValueError(
                f"the catalog lacks {table_name}, and its folders do not tell the partition types"
            )
        return self.table(TableSpec(name, dict(stored_df.dtypes)))

    def replace(self, name: str, df: DataFrame) -> int:
        """Overwrite the table's data and schema with ``df``, creating the table if it does not exist."""
        if name in _LOADED_TABLES and _LOADED_TABLES[name].columns == dict(df.dtypes):
            return self.table(_LOADED_TABLES[name]).replace_all(df)
        spec = TableSpec(name, dict(df.dtypes))
        table = self.find(name)
        if table and list(table.spec.columns.items()) != df.dtypes:
            # Materialize all the new rows before dropping the old table.
            df = materialize_as_parquet(df)
            self.spark.sql(f"DROP TABLE {table.name}")
            table = None
        return (table or self.table(spec)).replace_all(df, clustered=True)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema with a derived result, and read it back."""
        self.replace(name, df)
        return self.spark.table(f"{self.dataset}.{name}")


def _normalise_spec(spec: TableSpec) -> TableSpec:
    """Remove spaces from the column types so that specs can be compared."""
    return TableSpec(
        spec.name,
        {col: dtype.replace(" ", "") for col, dtype in spec.columns.items()},
        spec.partition_by,
    )


class Table:
    """A warehouse table. Writes resolve columns by name, then log and return the number of rows written."""

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec) -> None:
        self.spark = spark
        self.name = name
        self.spec = spec
        self._data_columns = [
            column for column in spec.columns if column not in spec.partition_by
        ]

    def create(self) -> None:
        """Register the table, reusing any files left by an earlier session that are missing from the catalog."""
        columns_ddl = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.spec.columns.items()
        )
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet"
        )
        if self.spec.partition_by:
            statement += f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({self._partition_list})"
        try:
            self.spark.sql(statement)
        except SparkRuntimeException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            self.spark.sql(f"{statement} LOCATION '{self.spec.name}'")
            if self.spec.partition_by:
                self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).selectExpr(
            *(f"`{name}`" for name in self.spec.columns)
        )

    def append(self, df: DataFrame, *, clustered: bool = False) -> int:
        """Append ``df``. Set ``clustered`` to skip the shuffle if it is already clustered by partition."""
        return self._insert(df, overwrite=False, clustered=clustered)[0]

    def replace_all(self, df: DataFrame, *, clustered: bool = False) -> int:
        """Overwrite the entire table with ``df``."""
        if not self.spec.partition_by:
            return self._insert(df, overwrite=True, clustered=clustered)[0]
        has_partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        existing_partitions = self._partitions_of(self.read()) if has_partitions else ()
        return self.replace_partitions(df, existing_partitions, clustered=clustered)

    def sync(self, df: DataFrame) -> int:
        """Like :meth:`replace_all`, but shuffle and rewrite only the partitions that changed.

        Changes are detected by summing row hashes per partition, so ``df`` is read twice unless the table is empty.
        """
        target_df = self.read()
        if target_df.isEmpty():
            return self.replace_partitions(df)
        row_hash = F.xxhash64(
            *self._data_columns, *map(F.isnull, self._data_columns)
        ).cast("decimal(28, 0)")
        signed_df = (
            self._conform(df)
            .withColumn("sign", F.lit(1))
            .union(self._conform(target_df).select("*", F.lit(-1)))
        )
        diff_df = signed_df.groupBy(*self.spec.partition_by).agg(
            F.sum(row_hash * F.col("sign")).alias("balance")
        )
        if not (
            changed_partitions := self._partitions_of(diff_df.filter("balance <> 0"))
        ):
            return 0
        return self.replace_partitions(
            self._in_partitions(df, changed_partitions), changed_partitions
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[tuple] = (),
        *,
        clustered: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows."""
        row_count, written_partitions = self._insert(
            df, overwrite=True, clustered=clustered
        )
        for values in set(partitions) - written_partitions:
            partition_spec = ", ".join(
                f"{name} = :{name}" for name in self.spec.partition_by
            )
            nulls = ", ".join("NULL" for _ in self._data_columns)
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false",
                dict(zip(self.spec.partition_by, values)),
            )
        return row_count

    def replace_slices(
        self, df: DataFrame, slices_df: DataFrame, *, clustered: bool = False
    ) -> int:
        """Delete the stored rows that match ``slices_df`` on all of its columns, and insert ``df``.

        Matching is null-safe. Only affected partitions are rewritten, and the old files stay in place until
        the new ones are complete. ``df`` is read twice, so it should be materialized. If it is ``clustered``
        and the slice keys are small enough to broadcast, neither the new nor the retained rows are shuffled.
        """
        slice_key = F.struct(*slices_df.columns)
        keys_df = slices_df.distinct().select(slice_key.alias("slice_key"))
        target_df = self.read()
        if set(self.spec.partition_by) <= set(slices_df.columns):
            partition_fields = ", ".join(
                f"slice_key.{name}" for name in self.spec.partition_by
            )
            keys = materialize_with_stats(
                keys_df, partitions=f"collect_set(struct({partition_fields}))"
            )
            affected_partitions = set(map(tuple, keys.metrics["partitions"]))
        else:
            keys = materialize_with_stats(keys_df)
            matched_df = lookup_join(
                target_df.withColumn("slice_key", slice_key),
                keys,
                ["slice_key"],
                "semi",
            )
            affected_partitions = self._partitions_of(
                matched_df.unionByName(df, allowMissingColumns=True)
            )
        if not affected_partitions:
            return 0
        target_df = self._in_partitions(target_df, affected_partitions)
        retained_df = lookup_join(
            target_df.withColumn("slice_key", slice_key), keys, ["slice_key"], "anti"
        )
        merged_df = self._conform(retained_df).union(self._conform(df))
        return self.replace_partitions(
            merged_df, affected_partitions, clustered=clustered and fits_broadcast(keys)
        )

    @property
    def _partition_list(self) -> str:
        return ", ".join(self.spec.partition_by)

    def _partitions_of(self, df: DataFrame) -> set[tuple]:
        """Collect the distinct partition values. Partitions are months or dates, so the result stays small."""
        return {
            tuple(row)
            for row in df.select(*self.spec.partition_by).distinct().collect()
        }

    def _in_partitions(self, df: DataFrame, partitions: set[tuple]) -> DataFrame:
        """Filter to a superset of the given partitions, using predicates that allow partition pruning."""
        for name, values in zip(self.spec.partition_by, zip(*partitions)):
            df = df.filter(
                F.col(name).isin(*set(values))
                | (F.isnull(name) & F.lit(None in values))
            )
        return df

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(f"`{name}`" for name in [*self._data_columns, *self.spec.partition_by])
        )

    def _insert(
        self, df: DataFrame, *, overwrite: bool, clustered: bool
    ) -> tuple[int, set[tuple]]:
        df = self._conform(df)
        if not clustered:
            df = df.hint("rebalance", *self.spec.partition_by)
        metric_exprs = [F.count("*").alias("row_count")]
        if self.spec.partition_by:
            metric_exprs.append(
                F.expr(f"collect_set(struct({self._partition_list})) AS partitions")
            )
        observation = Observation()
        df.observe(observation, *metric_exprs).write.insertInto(self.name, overwrite)
        metrics = observation.get
        logger.info("%s rows=%d", self.name, metrics["row_count"])
        return metrics["row_count"], {
            tuple(values) for values in metrics.get("partitions", ())
        }
