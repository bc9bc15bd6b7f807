"""Load externally staged Parquet files into a fixed table, into tables selected by file name, or into any table
using the files' own schema. Columns are always matched by name, and missing columns are filled with typed nulls.
"""

from __future__ import annotations

import logging
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.branches import run_in_parallel
from spokehouse.plans.routing import (
    DEFAULT_CATALOG,
    FALLBACK_TABLE,
    TABLE_BY_PREFIX,
    qualified_name,
)
from spokehouse.schemas import FEED_SNAPSHOT_KEY, SOURCE_MONTH_KEY, TRIPS, TableSpec
from spokehouse.sinks.load_log import LoadRun
from spokehouse.sinks.staging import LoadResult, load_rows, report_problems
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.workspace import hadoop_path, literal_path

# Spark error classes raised for non-Parquet files, corrupt files and incompatible column types.
_UNREADABLE_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA|CANNOT_MERGE_SCHEMAS"
)

logger = logging.getLogger(__name__)


class FileLoadResult(NamedTuple):
    """Result of loading one staged file. ``status`` is ``loaded`` or ``failed``."""

    object_key: str
    table: str
    write_mode: str
    status: str
    rows_loaded: int


class TableLoadResult(NamedTuple):
    """Result of one table load. ``refusal`` is the reason the load was rejected, or None if it succeeded."""

    table_id: str
    rows_loaded: int
    refusal: str | None = None


def load_folder(folder: str, spec: TableSpec, warehouse: Warehouse) -> LoadResult:
    """Append all files in a folder partitioned like the trips, stops or routes table. Months remain strings."""
    df = warehouse.spark.read.schema(warehouse.table(spec).read().schema).parquet(
        literal_path(folder)
    )
    return _append_and_log(df, spec, folder, warehouse)


def _append_and_log(
    df: DataFrame, spec: TableSpec, folder: str, warehouse: Warehouse
) -> LoadResult:
    run = LoadRun.start(warehouse)
    if spec is TRIPS:
        # Trips that already have a load ID keep it and are not logged under this run.
        load_keys = df.filter("load_id IS NULL").select(*SOURCE_MONTH_KEY)
        df = run.stamp(df)
    else:
        load_keys = df.select(*FEED_SNAPSHOT_KEY)
    result = load_rows(df, warehouse.table(spec))
    run.log(
        spec,
        load_keys.distinct().selectExpr("*", "NULL AS archive_id", "NULL AS problem"),
        folder,
    )
    return result


def load_by_file_name(folder: str, warehouse: Warehouse) -> list[FileLoadResult]:
    """Load a folder recursively, routing files to tables by base name, and return one result per file.

    Trips, stops and routes are appended using their fixed schemas. Any other file overwrites the fallback table's
    data and schema, so that table ends up holding the last readable one in path order. Unreadable files are skipped
    and reported in ``load_problems`` without blocking the rest. A ``*.parquet`` folder counts as one multi-part file.
    """
    files_by_prefix: dict[str | None, dict[str, list[str]]] = defaultdict(dict)
    for key, parts in _list_staged_files(warehouse.spark, folder).items():
        base_name = key.rpartition("/")[2]
        files_by_prefix[next(filter(base_name.startswith, TABLE_BY_PREFIX), None)][
            key
        ] = parts
    append = partial(_append_files, folder=folder, warehouse=warehouse)
    append_tasks = (
        partial(append, files_by_prefix[prefix], spec)
        for prefix, spec in TABLE_BY_PREFIX.items()
    )
    results_by_table = run_in_parallel(
        warehouse.spark,
        *append_tasks,
        partial(_replace_fallback, files_by_prefix[None], warehouse),
    )
    results = sorted(
        result for table_results in results_by_table for result in table_results
    )
    if failures := [
        (result.table, None, result.object_key, None, "unreadable")
        for result in results
        if result.status == "failed"
    ]:
        schema = "table_name string, publisher_id bigint, partition_value string, archive_id bigint, problem string"
        report_problems(warehouse, warehouse.spark.createDataFrame(failures, schema))
    return results


def _list_staged_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Map each file's relative path to its part files, with keys in code point order. No files are opened."""
    listing = spark.read.format("binaryFile").load(
        literal_path(folder), recursiveFileLookup=True
    )
    root_path = hadoop_path(spark, folder)[1].toUri().getPath()
    files = defaultdict(list)
    for part in listing.inputFiles():
        relative_path = _uri_to_path(part).removeprefix(root_path.rstrip("/") + "/")
        files[re.sub(r"(?s)(?<=\.parquet)/.*", "", relative_path)].append(part)
    return dict(sorted(files.items()))


def _append_files(
    files: dict[str, list[str]], spec: TableSpec, folder: str, warehouse: Warehouse
) -> list[FileLoadResult]:
    read_fn = partial(
        _read_parts, warehouse.spark.read.schema(warehouse.table(spec).read().schema)
    )
    row_counts = _count_readable_rows(files, read_fn)
    if row_counts:
        df = read_fn([part for key in row_counts for part in files[key]])
        partition_column = spec.partition_by[0]
        value_from_path = F.expr(
            f"nullif(regexp_extract(_metadata.file_path, '.*/{partition_column}=([^/]*)/'), '')"
        )
        df = df.withColumn(
            partition_column,
            F.coalesce(
                value_from_path.try_cast(spec.columns[partition_column]),
                partition_column,
            ),
        )
        _append_and_log(df, spec, folder, warehouse)
    return _build_file_results(files, row_counts, spec.name, "append")


def _replace_fallback(
    files: dict[str, list[str]], warehouse: Warehouse
) -> list[FileLoadResult]:
    """Fully read and count each file using its own schema, but write only the last readable one."""
    read_fn = partial(_read_parts, warehouse.spark.read.option("mergeSchema", True))
    row_counts = {
        key: count
        for key in files
        for count in _count_readable_rows({key: files[key]}, read_fn).values()
    }
    if row_counts:
        warehouse.replace(FALLBACK_TABLE, read_fn(files[max(row_counts)]))
    return _build_file_results(files, row_counts, FALLBACK_TABLE, "truncate")


def _count_readable_rows(
    files: dict[str, list[str]], read_fn: Callable[[list[str]], DataFrame]
) -> dict[str, int]:
    """Return the row count of each fully readable file.

    All files are read in one job and bisected only if it fails, so isolating a few bad files takes few jobs.
    """
    if not files:
        return {}
    try:
        df = read_fn([part for parts in files.values() for part in parts])
        hashable_exprs = (
            f"string(`{name}`)" if "map<" in sql_type else f"`{name}`"
            for name, sql_type in df.dtypes
        )
        row_hash = F.xxhash64(*map(F.expr, hashable_exprs))
        part_stats = (
            df.groupBy("_metadata.file_path")
            .agg(F.count("*"), F.max(row_hash))
            .collect()
        )
    except (Py4JJavaError, PySparkException) as error:
        if not _UNREADABLE_ERROR_PATTERN.search(str(error)):
            raise
        items = list(files.items())
        halves = (
            (items[: len(items) // 2], items[len(items) // 2 :])
            if len(items) > 1
            else ()
        )
        return {
            key: count
            for half in halves
            for key, count in _count_readable_rows(dict(half), read_fn).items()
        }
    row_counts = Counter({_uri_to_path(part): count for part, count, _ in part_stats})
    # Spark silently skips zero-byte part files, even though they are not valid Parquet.
    return {
        key: sum(row_counts[_uri_to_path(part)] for part in parts)
        for key, parts in files.items()
        if all(
            row_counts[_uri_to_path(part)] or _get_file_size(df.sparkSession, part)
            for part in parts
        )
    }


def _get_file_size(spark: SparkSession, uri: str) -> int:
    file_system, path = hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def _build_file_results(
    files: dict[str, list[str]], row_counts: dict[str, int], table: str, mode: str
) -> list[FileLoadResult]:
    return [
        FileLoadResult(
            key,
            table,
            mode,
            "loaded" if key in row_counts else "failed",
            row_counts.get(key, 0),
        )
        for key in files
    ]


def _read_parts(reader: DataFrameReader, parts: list[str]) -> DataFrame:
    return reader.parquet(*(literal_path(unquote(part)) for part in parts))


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


@dataclass(frozen=True)
class ParquetLoader:
    """Generic Parquet-to-table loader. ``open_dataset`` returns a dataset's warehouse, creating it if missing.

    Table names are ``DATASET.TABLE`` or ``CATALOG.DATASET.TABLE``; ``main`` refers to the session catalog.
    """

    open_dataset: Callable[[str], Warehouse]

    def load(
        self, files: Sequence[str], table_name: str, mode: str = "append"
    ) -> TableLoadResult:
        """Append the files to the table, or overwrite its data and schema in ``truncate`` mode.

        A missing table is created with the files' column names, order and types. An append is rejected entirely
        if any incoming column is missing from the table or has a different type.
        """
        if mode not in ("append", "truncate"):
            raise ValueError(f"the mode is append or truncate, not {mode!r}")
        table_id = qualified_name(table_name)
        warehouse, name = self._locate(table_id)
        df = warehouse.spark.read.parquet(
            *map(literal_path, files), mergeSchema=True, recursiveFileLookup=True
        )
        table = warehouse.find(name) if mode == "append" else None
        if table is None:
            return TableLoadResult(table_id, warehouse.replace(name, df))

        target_types = {
            column.lower(): sql_type for column, sql_type in table.spec.columns.items()
        }
        if mismatches := [
            f"{column} {sql_type}"
            for column, sql_type in df.dtypes
            if target_types.get(column.lower()) != sql_type
        ]:
            rejection_reason = f"it has no column {', '.join(mismatches)}"
            logger.warning("%s refused a load: %s", table_id, rejection_reason)
            return TableLoadResult(table_id, 0, rejection_reason)
        missing_columns = target_types.keys() - map(str.lower, df.columns)
        aligned = df.select(
            "*", *(F.lit(None).alias(column) for column in missing_columns)
        )
        return TableLoadResult(
            table_id, table.append(aligned, clustered=not table.spec.partition_by)
        )

    def read(self, table_name: str) -> DataFrame:
        warehouse, name = self._locate(qualified_name(table_name))
        return warehouse.find(name).read()

    def _locate(self, table_id: str) -> tuple[Warehouse, str]:
        dataset, _, name = table_id.removeprefix(f"{DEFAULT_CATALOG}.").rpartition(".")
        return self.open_dataset(dataset), name
